SELECT
    d.*,
    CASE
        WHEN measures IS NULL THEN 'inserted'
        WHEN measures IS NOT DISTINCT FROM [orders, units, gross_revenue, net_revenue, margin] THEN 'unchanged'
        ELSE 'updated'
    END AS action
FROM daily_sales d
LEFT JOIN (
    SELECT
        order_date, channel, category,
        [count(*), sum(quantity)::BIGINT, sum(gross_amount), sum(net_amount), sum(margin_amount)] AS measures
    FROM earlier_fact
    WHERE is_completed
    GROUP BY order_date, channel, category
) e ON e.order_date IS NOT DISTINCT FROM d.order_date
    AND e.channel IS NOT DISTINCT FROM d.channel
    AND e.category IS NOT DISTINCT FROM d.category
