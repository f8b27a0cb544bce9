WITH reloaded AS (
    SELECT object_path FROM data_files
    WHERE feed = 'transaction' AND is_latest
        AND regexp_full_match(object_path, '.*transaction/2026-01-0[1-4]/.*[.]csv')
    QUALIFY bool_and(status = 'loaded') OVER () AND row_count > 0
)
SELECT
    object_path AS _src_file, record_no AS _src_row_number, modified_at AS _src_file_modified,
    f[1] AS transaction_id, f[16] AS status, f[11]::DECIMAL(12, 2) AS net_amount, again AS reloaded
FROM (SELECT *, object_path IN (SELECT object_path FROM reloaded) AS again FROM good_records)
WHERE layout = 'transaction' AND CASE WHEN again THEN is_latest ELSE is_original END
