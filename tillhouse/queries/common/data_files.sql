-- Every version of every data file of the four feeds, and what loading it gives.
SELECT
    v.*,
    first_error_line,
    CASE WHEN first_error_line IS NULL THEN 'loaded' ELSE 'skipped' END AS status,
    CASE WHEN first_error_line IS NULL THEN coalesce(records, 0) ELSE 0 END AS row_count
FROM landing_versions v
LEFT JOIN (
    SELECT
        layout AS feed, object_path, modified_at,
        count(*) AS records,
        min(line_no) FILTER (error_kind IS NOT NULL) AS first_error_line
    FROM checked_records
    GROUP BY ALL
) USING (feed, object_path, modified_at)
WHERE kind = 'data'
