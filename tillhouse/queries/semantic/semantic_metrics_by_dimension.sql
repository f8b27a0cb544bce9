SELECT
    dimension, dimension_value,
    (sum(net_amount) FILTER (is_completed))::DECIMAL(22, 2) AS net_revenue,
    count(*) FILTER (is_completed) AS order_count,
    (sum(margin_amount) FILTER (is_completed))::DECIMAL(22, 2) AS total_margin,
    count(transaction_id) AS transaction_count
FROM (SELECT * FROM fact_by_dimension UNION ALL BY NAME SELECT 'all' AS dimension)
GROUP BY dimension, dimension_value
