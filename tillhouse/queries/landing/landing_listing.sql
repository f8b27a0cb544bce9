SELECT
    object_path, feed, kind, file_date, count(*) OVER (PARTITION BY object_path) AS versions, modified_at, size_bytes
FROM landing_versions
QUALIFY is_latest
