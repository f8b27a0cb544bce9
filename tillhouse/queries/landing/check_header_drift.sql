WITH feeds(feed, names) AS (VALUES
    ('transaction', 'transaction_id,event_ts,customer_id,product_id,campaign_id,quantity,unit_price,unit_cost,'
        || 'discount_pct,gross_amount,net_amount,margin_amount,currency,payment_method,channel,status'),
    ('customer', 'customer_id,first_name,last_name,email,tier,credit_limit,state,city,postal_code,signup_date,'
        || 'marketing_opt_in,is_active,snapshot_date'),
    ('product', 'product_id,sku,brand,category,subcategory,product_name,unit_price,unit_cost,weight_kg,'
        || 'launch_date,is_available,snapshot_date'),
    ('campaign', 'campaign_id,campaign_code,campaign_name,channel,budget_aud,discount_pct,start_date,is_running,'
        || 'snapshot_date')
),
positions AS (
    SELECT *, unnest(generate_series(1, greatest(len(declared), len(f))))::INTEGER AS position
    FROM landing_fields
    JOIN landing_versions USING (object_path, modified_at)
    JOIN (SELECT feed, string_split(names, ',') AS declared FROM feeds) USING (feed)
    WHERE is_header AND kind = 'data'
)
SELECT
    object_path, modified_at, feed, position, declared[position] AS expected, f[position] AS found,
    CASE
        WHEN list_contains(declared, lower(found)) THEN 'moved'
        WHEN expected IS NULL THEN 'extra'
        WHEN found IS NULL THEN 'missing'
        ELSE 'renamed'
    END AS drift
FROM positions
WHERE NOT coalesce(expected = lower(found), false)
