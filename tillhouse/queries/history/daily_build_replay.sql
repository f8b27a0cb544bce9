WITH first_seen AS (
    SELECT min(build_date) AS first_build FROM fact_per_build WHERE order_date IS NOT NULL GROUP BY order_date
)
SELECT
    b.build_date,
    count(f.build_date) AS fact_rows,
    count(*) FILTER (status = 'completed') AS orders,
    (sum(net_amount) FILTER (status = 'completed'))::DECIMAL(22, 2) AS net_revenue,
    (SELECT count(*) FROM first_seen WHERE first_build = b.build_date) AS new_days,
    (SELECT count(*) FROM first_seen WHERE first_build <= b.build_date) AS summarised_days
FROM daily_builds b LEFT JOIN fact_per_build f ON f.build_date = b.build_date
GROUP BY b.build_date
