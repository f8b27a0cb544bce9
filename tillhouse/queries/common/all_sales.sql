-- The transactions of every load, current or not, with today's snapshot attributes.
SELECT
    *,
    CAST(event_ts AS DATE) AS order_date,
    CAST(extract(hour FROM event_ts) AS INTEGER) AS order_hour,
    status = 'completed' AS is_completed
FROM all_transactions
LEFT JOIN (
    SELECT customer_id, tier AS customer_tier, state AS customer_state, city AS customer_city
    FROM all_customers WHERE is_current
) USING (customer_id)
LEFT JOIN (
    SELECT product_id, sku, brand, category, subcategory, product_name FROM all_products WHERE is_current
) USING (product_id)
LEFT JOIN (SELECT campaign_id, campaign_name FROM all_campaigns WHERE is_current) USING (campaign_id)
