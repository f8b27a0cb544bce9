-- Leaves out the checksum and the load time, which are the loader's own.
SELECT
    f[1]::BIGINT AS customer_id, f[2] AS first_name, f[3] AS last_name, f[4] AS email, f[5] AS tier,
    f[6]::DECIMAL(12, 2) AS credit_limit, f[7] AS state, f[8] AS city, f[9] AS postal_code,
    f[10]::DATE AS signup_date, f[11]::BOOLEAN AS marketing_opt_in, f[12]::BOOLEAN AS is_active,
    f[13]::DATE AS snapshot_date,
    object_path AS _src_file, record_no AS _src_row_number, modified_at AS _src_file_modified
FROM good_records
WHERE layout = 'customer' AND is_latest
