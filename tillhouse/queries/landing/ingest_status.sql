SELECT
    env, feed,
    CASE WHEN count(last_attempt) < count(*) THEN 'pending' ELSE 'idle' END AS loader_state,
    count(*) FILTER (last_status = 'loaded') AS loaded_files,
    count(*) FILTER (last_status = 'skipped') AS failed_files,
    count(*) FILTER (last_status IS NULL) AS pending_files,
    max(last_attempt) AS last_attempt_at,
    first(object_path ORDER BY last_failure DESC, object_path DESC) FILTER (last_failure IS NOT NULL) AS last_error_file
FROM data_files
LEFT JOIN (
    SELECT
        object_path,
        max(attempted_at) AS last_attempt,
        arg_max(status, attempted_at) AS last_status,
        max(attempted_at) FILTER (status = 'skipped') AS last_failure
    FROM automatic_attempts
    GROUP BY object_path
) USING (object_path)
WHERE is_latest
GROUP BY env, feed
