-- Leaves out the checksum and the load time, which are the loader's own.
SELECT
    f[1]::BIGINT AS campaign_id, f[2] AS campaign_code, f[3] AS campaign_name, f[4] AS channel,
    f[5]::DECIMAL(14, 2) AS budget_aud, f[6]::DECIMAL(5, 4) AS discount_pct, f[7]::DATE AS start_date,
    f[8]::BOOLEAN AS is_running, f[9]::DATE AS snapshot_date,
    object_path AS _src_file, record_no AS _src_row_number, modified_at AS _src_file_modified
FROM good_records
WHERE layout = 'campaign' AND is_latest
