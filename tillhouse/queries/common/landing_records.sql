-- Every record of every version, numbered from 1.
SELECT
    * EXCLUDE (is_header, is_blank),
    row_number() OVER (PARTITION BY object_path, modified_at ORDER BY line_no) AS record_no
FROM landing_fields
WHERE NOT is_header AND NOT is_blank
