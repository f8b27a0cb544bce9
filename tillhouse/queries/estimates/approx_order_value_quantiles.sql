-- States each group's sorted order values, among which the job's quantiles must lie at the right ranks.
SELECT channel, category, count(*) AS orders, list(net_amount ORDER BY net_amount) AS amounts
FROM fact
WHERE is_completed AND net_amount IS NOT NULL
GROUP BY channel, category
