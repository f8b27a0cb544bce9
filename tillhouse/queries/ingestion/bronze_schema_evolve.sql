SELECT
    object_path AS _src_file, record_no AS _src_row_number, f[1]::BIGINT AS product_id, f[6] AS product_name,
    f[7]::DECIMAL(12, 2) AS unit_price, f[12]::DATE AS snapshot_date, f[13] AS colour,
    layout = 'coloured_product' AS after_change
FROM good_records
WHERE layout IN ('product', 'coloured_product') AND is_latest
