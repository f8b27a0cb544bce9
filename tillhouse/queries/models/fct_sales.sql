SELECT
    transaction_id, event_ts, order_date, order_hour, status, is_completed, channel, payment_method, currency,
    customer_id, customer_tier, customer_state, customer_city, product_id, sku, brand, category, subcategory,
    product_name, campaign_id, campaign_name, quantity, unit_price, unit_cost, discount_pct, gross_amount,
    net_amount, margin_amount, _file_date, _src_file
FROM fact
