SELECT
    order_date, customer_state, brand, campaign_name,
    (sum(net_amount) FILTER (is_completed))::DECIMAL(22, 2) AS net_revenue,
    count(*) FILTER (is_completed) AS order_count,
    (sum(margin_amount) FILTER (is_completed))::DECIMAL(22, 2) AS total_margin,
    count(transaction_id) AS transaction_count
FROM fact
WHERE customer_tier IN ('gold', 'platinum') AND order_hour BETWEEN 9 AND 21
GROUP BY order_date, customer_state, brand, campaign_name
