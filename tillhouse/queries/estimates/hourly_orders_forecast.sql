-- States the actual orders and the forecast to beat: the mean of the same hour over the three weeks before.
WITH sales AS (
    SELECT channel, event_ts::DATE AS day, extract(hour FROM event_ts) AS order_hour
    FROM all_transactions WHERE is_current AND status = 'completed' AND channel IS NOT NULL
),
days AS (
    SELECT channel, DATE '2026-01-25' + unnest(range(7))::INTEGER AS order_date
    FROM (SELECT DISTINCT channel FROM sales WHERE day < DATE '2026-01-25')
)
SELECT
    channel, order_date, order_hour::INTEGER AS order_hour,
    count(*) FILTER (day = order_date) AS actual_orders,
    count(*) FILTER (day BETWEEN DATE '2026-01-04' AND DATE '2026-01-24') / 21 AS baseline
FROM (SELECT *, unnest(range(24)) AS order_hour FROM days)
LEFT JOIN sales USING (channel, order_hour)
GROUP BY channel, order_date, order_hour
