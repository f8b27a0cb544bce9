-- Each day's completed sales by channel and by category.
SELECT
    order_date,
    CASE WHEN grouping(channel) = 0 THEN 'channel' ELSE 'category' END AS dim,
    coalesce(channel, category) AS val,
    sum(net_amount)::DECIMAL(22, 2) AS net,
    count(*) AS orders
FROM fact
WHERE is_completed
GROUP BY GROUPING SETS ((order_date, channel), (order_date, category))
