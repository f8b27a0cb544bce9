-- Per layout, the files it is tried on, its number of fields, and its typed columns. A decimal's bound is the
-- least magnitude that no longer fits once rounded.
SELECT layout, folder, suffix, width, c[1] AS position, c[2] AS column_name, c[3] AS type, c[4] AS bound
FROM (
    SELECT *, unnest(typed) AS c
    FROM (VALUES
        ('transaction', 'transaction', '.csv', 16, [
            (2, 'event_ts', 'timestamp', NULL), (3, 'customer_id', 'bigint', NULL),
            (4, 'product_id', 'bigint', NULL), (5, 'campaign_id', 'bigint', NULL), (6, 'quantity', 'bigint', NULL),
            (7, 'unit_price', 'decimal', '9999999999.995'), (8, 'unit_cost', 'decimal', '9999999999.995'),
            (9, 'discount_pct', 'decimal', '9.99995'), (10, 'gross_amount', 'decimal', '9999999999.995'),
            (11, 'net_amount', 'decimal', '9999999999.995'), (12, 'margin_amount', 'decimal', '9999999999.995')]),
        ('customer', 'customer', '.csv', 13, [
            (1, 'customer_id', 'bigint', NULL), (6, 'credit_limit', 'decimal', '9999999999.995'),
            (10, 'signup_date', 'date', NULL), (11, 'marketing_opt_in', 'boolean', NULL),
            (12, 'is_active', 'boolean', NULL), (13, 'snapshot_date', 'date', NULL)]),
        ('product', 'product', '.csv', 12, [
            (1, 'product_id', 'bigint', NULL), (7, 'unit_price', 'decimal', '9999999999.995'),
            (8, 'unit_cost', 'decimal', '9999999999.995'), (9, 'weight_kg', 'decimal', '9999999.9995'),
            (10, 'launch_date', 'date', NULL), (11, 'is_available', 'boolean', NULL),
            (12, 'snapshot_date', 'date', NULL)]),
        ('coloured_product', 'product', '.csv', 13, [
            (1, 'product_id', 'bigint', NULL), (7, 'unit_price', 'decimal', '9999999999.995'),
            (8, 'unit_cost', 'decimal', '9999999999.995'), (9, 'weight_kg', 'decimal', '9999999.9995'),
            (10, 'launch_date', 'date', NULL), (11, 'is_available', 'boolean', NULL),
            (12, 'snapshot_date', 'date', NULL)]),
        ('campaign', 'campaign', '.csv', 9, [
            (1, 'campaign_id', 'bigint', NULL), (5, 'budget_aud', 'decimal', '999999999999.995'),
            (6, 'discount_pct', 'decimal', '9.99995'), (7, 'start_date', 'date', NULL),
            (8, 'is_running', 'boolean', NULL), (9, 'snapshot_date', 'date', NULL)]),
        ('stock', 'stock', '.csv', 4, [
            (1, 'product_id', 'bigint', NULL), (3, 'on_hand', 'bigint', NULL), (4, 'snapshot_date', 'date', NULL)]),
        ('manifest', NULL, '.ctrl', 6, [(2, 'record_count', 'bigint', NULL), (4, 'business_date', 'date', NULL)])
    ) AS layouts(layout, folder, suffix, width, typed)
)
