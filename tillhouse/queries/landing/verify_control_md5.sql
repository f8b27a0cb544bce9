SELECT
    data_path, expected_md5, digest AS actual_md5,
    CASE
        WHEN NOT has_data THEN 'no_data'
        WHEN NOT has_manifest THEN 'no_manifest'
        WHEN expected_md5 IS NULL THEN 'bad_manifest'
        WHEN expected_md5 != actual_md5 THEN 'mismatch'
        ELSE 'ok'
    END AS outcome
FROM manifest_pairs
