SELECT
    env, order_date, channel, category,
    count(*) AS orders,
    sum(quantity)::BIGINT AS units,
    sum(gross_amount)::DECIMAL(22, 2) AS gross_revenue,
    sum(net_amount)::DECIMAL(22, 2) AS net_revenue,
    sum(margin_amount)::DECIMAL(22, 2) AS margin
FROM landed_fact
WHERE state = 'latest' AND status = 'completed' AND env IN (
    SELECT env FROM landed_fact WHERE state = 'latest' GROUP BY env HAVING count(DISTINCT transaction_id) = count(*)
)
GROUP BY env, order_date, channel, category
