SELECT
    channel,
    (sum(net_amount) FILTER (is_completed))::DECIMAL(22, 2) AS net_revenue,
    count(*) FILTER (is_completed) AS order_count
FROM fact
GROUP BY channel
