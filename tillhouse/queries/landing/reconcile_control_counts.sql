SELECT
    data_path, feed, expected_rows, row_count AS loaded_rows,
    CASE
        WHEN NOT has_data THEN 'no_data'
        WHEN NOT has_manifest THEN 'no_manifest'
        WHEN expected_rows IS NULL THEN 'bad_manifest'
        WHEN status = 'skipped' THEN 'skipped'
        WHEN expected_rows != row_count THEN 'mismatch'
        ELSE 'ok'
    END AS outcome
FROM manifest_pairs
