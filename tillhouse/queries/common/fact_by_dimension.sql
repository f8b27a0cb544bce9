-- Every fact row once per dimension of the semantic model, and once as 'all', with its value as text.
SELECT
    *,
    unnest([
        'all', 'order_date', 'order_hour', 'status', 'channel', 'payment_method', 'customer_tier',
        'customer_state', 'category', 'brand', 'product_name', 'campaign_name'
    ]) AS dimension,
    unnest([
        NULL, order_date::VARCHAR, order_hour::VARCHAR, status, channel, payment_method, customer_tier,
        customer_state, category, brand, product_name, campaign_name
    ]) AS dimension_value
FROM fact
