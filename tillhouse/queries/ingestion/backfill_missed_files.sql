SELECT object_path, feed, modified_at, status, row_count AS rows_loaded
FROM data_files
WHERE is_latest AND object_path NOT IN (SELECT object_path FROM automatic_attempts)
