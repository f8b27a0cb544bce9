-- Completed sales by day, channel and category.
SELECT
    order_date, channel, category,
    count(*) AS orders,
    sum(quantity)::BIGINT AS units,
    sum(gross_amount)::DECIMAL(22, 2) AS gross_revenue,
    sum(net_amount)::DECIMAL(22, 2) AS net_revenue,
    sum(margin_amount)::DECIMAL(22, 2) AS margin
FROM fact
WHERE status = 'completed'
GROUP BY order_date, channel, category
