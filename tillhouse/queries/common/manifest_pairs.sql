-- The latest data files beside their latest manifests; either may be missing.
SELECT
    data_path, coalesce(d.feed, m.feed) AS feed,
    d.object_path IS NOT NULL AS has_data, m.feed IS NOT NULL AS has_manifest,
    status, row_count, digest, f[2]::BIGINT AS expected_rows, lower(f[3]) AS expected_md5
FROM (SELECT *, object_path AS data_path FROM data_files WHERE is_latest) d
FULL JOIN (
    SELECT regexp_replace(object_path, '[.]ctrl$', '.csv') AS data_path, feed, f
    FROM landing_versions
    LEFT JOIN (
        SELECT object_path, modified_at, f FROM good_records
        QUALIFY count(*) OVER (PARTITION BY object_path, modified_at) = 1
    ) USING (object_path, modified_at)
    WHERE kind = 'manifest' AND is_latest
) m USING (data_path)
