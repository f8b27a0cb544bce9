-- Leaves out the checksum and the load time, which are the loader's own.
SELECT
    f[1]::BIGINT AS product_id, f[2] AS sku, f[3] AS brand, f[4] AS category, f[5] AS subcategory,
    f[6] AS product_name, f[7]::DECIMAL(12, 2) AS unit_price, f[8]::DECIMAL(12, 2) AS unit_cost,
    f[9]::DECIMAL(10, 3) AS weight_kg, f[10]::DATE AS launch_date, f[11]::BOOLEAN AS is_available,
    f[12]::DATE AS snapshot_date,
    object_path AS _src_file, record_no AS _src_row_number, modified_at AS _src_file_modified
FROM good_records
WHERE layout = 'product' AND is_latest
