SELECT
    env, feed, (row_number() OVER (PARTITION BY env, feed ORDER BY object_path, record_no))::INTEGER AS position,
    object_path, f[1] AS field_1, f[2] AS field_2
FROM landing_records JOIN landing_versions USING (object_path, modified_at)
WHERE kind = 'data' AND is_latest AND f IS NOT NULL
QUALIFY position <= 5
