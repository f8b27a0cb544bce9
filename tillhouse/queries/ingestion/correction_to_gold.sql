SELECT
    env, order_date,
    count(*) FILTER (state = 'original') AS orders_before,
    count(*) FILTER (state = 'corrected') AS orders_after,
    (sum(net_amount) FILTER (state = 'original'))::DECIMAL(22, 2) AS net_before,
    (sum(net_amount) FILTER (state = 'corrected'))::DECIMAL(22, 2) AS net_after
FROM landed_fact
WHERE state IN ('original', 'corrected') AND status = 'completed'
GROUP BY env, order_date
