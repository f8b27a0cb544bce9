WITH members AS (
    SELECT * FROM (
        SELECT
            'customer' AS feed, customer_id AS member_id, _file_date, place, _src_row_number,
            ['first_name', 'last_name', 'email', 'tier', 'credit_limit', 'state', 'city', 'postal_code',
                'signup_date', 'marketing_opt_in', 'is_active'] AS names,
            [first_name, last_name, email, tier, credit_limit::VARCHAR, state, city, postal_code,
                signup_date::VARCHAR, marketing_opt_in::VARCHAR, is_active::VARCHAR] AS texts
        FROM all_customers
        UNION ALL
        SELECT
            'product', product_id, _file_date, place, _src_row_number,
            ['sku', 'brand', 'category', 'subcategory', 'product_name', 'unit_price', 'unit_cost', 'weight_kg',
                'launch_date', 'is_available'],
            [sku, brand, category, subcategory, product_name, unit_price::VARCHAR, unit_cost::VARCHAR,
                weight_kg::VARCHAR, launch_date::VARCHAR, is_available::VARCHAR]
        FROM all_products
        UNION ALL
        SELECT
            'campaign', campaign_id, _file_date, place, _src_row_number,
            ['campaign_code', 'campaign_name', 'channel', 'budget_aud', 'discount_pct', 'start_date', 'is_running'],
            [campaign_code, campaign_name, channel, budget_aud::VARCHAR, discount_pct::VARCHAR,
                start_date::VARCHAR, is_running::VARCHAR]
        FROM all_campaigns
    )
    WHERE place = 1 AND member_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed, _file_date, member_id ORDER BY _src_row_number) = 1
),
steps AS (
    SELECT feed, _file_date AS day, lag(_file_date) OVER (PARTITION BY feed ORDER BY _file_date) AS previous_date
    FROM bronze_loads
    WHERE place = 1 AND _file_date IS NOT NULL
    QUALIFY previous_date IS NOT NULL
)
SELECT
    feed, day AS _file_date, member_id, previous_date,
    CASE WHEN was IS NULL THEN 'added' WHEN texts IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
    CASE WHEN change_kind = 'changed' THEN array_to_string(
        [names[i] FOR i IN range(1, len(names) + 1) IF was[i] IS DISTINCT FROM texts[i]], ','
    ) END AS changed_columns
FROM (SELECT s.*, member_id, names, texts FROM steps s JOIN members m ON m.feed = s.feed AND _file_date = day)
FULL JOIN (
    SELECT s.*, member_id, texts AS was FROM steps s JOIN members m ON m.feed = s.feed AND _file_date = previous_date
) USING (feed, day, previous_date, member_id)
WHERE was IS DISTINCT FROM texts
