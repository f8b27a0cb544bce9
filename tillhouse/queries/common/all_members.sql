-- The ids of all three snapshot feeds in one table.
SELECT 'customer' AS feed, customer_id AS member_id, COLUMNS('^_'), is_current FROM all_customers
UNION ALL SELECT 'product', product_id, COLUMNS('^_'), is_current FROM all_products
UNION ALL SELECT 'campaign', campaign_id, COLUMNS('^_'), is_current FROM all_campaigns
