-- Every version of every landing object, with what its path says and the size and MD5 of its bytes.
SELECT
    object_path, modified_at,
    split_part(object_path, '/', 1) AS env,
    nullif(regexp_extract(object_path, '^[^/]+/ecommerce/([^/]+)/', 1), '') AS folder,
    CASE WHEN folder IN ('transaction', 'customer', 'product', 'campaign') THEN folder END AS feed,
    CASE
        WHEN feed IS NOT NULL AND ends_with(object_path, '.csv') THEN 'data'
        WHEN feed IS NOT NULL AND ends_with(object_path, '.ctrl') THEN 'manifest'
        ELSE 'ignored'
    END AS kind,
    try_cast(regexp_extract(object_path, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS file_date,
    modified_at = min(modified_at) OVER (PARTITION BY object_path) AS is_original,
    modified_at = max(modified_at) OVER (PARTITION BY object_path) AS is_latest,
    strlen(content) AS size_bytes,
    md5(content) AS digest
FROM (
    SELECT object_path, modified_at, string_agg(line_text || chr(10), '' ORDER BY line_no) AS content
    FROM landing_lines
    GROUP BY object_path, modified_at
)
