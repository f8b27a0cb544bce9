-- Leaves out the checksum and the load time, which are the loader's own.
SELECT
    f[1]::BIGINT AS product_id, f[2] AS depot, f[3]::BIGINT AS on_hand, f[4]::DATE AS snapshot_date,
    object_path AS _src_file, record_no AS _src_row_number, modified_at AS _src_file_modified
FROM good_records
WHERE layout = 'stock' AND is_latest
