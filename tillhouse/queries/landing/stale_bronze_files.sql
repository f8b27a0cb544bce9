SELECT object_path, feed, loaded_version, modified_at AS landing_version, row_count > 0 AS reloadable
FROM data_files
JOIN (
    SELECT
        object_path,
        arg_max(modified_at, attempted_at) FILTER (status = 'loaded') AS loaded_version,
        arg_max(digest, attempted_at) FILTER (status = 'loaded') AS loaded_digest
    FROM automatic_attempts
    GROUP BY object_path
) USING (object_path)
WHERE is_latest AND digest IS DISTINCT FROM loaded_digest
