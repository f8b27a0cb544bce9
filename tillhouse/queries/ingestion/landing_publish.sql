SELECT
    object_path, feed,
    try_cast(regexp_extract(object_path, '^[^/]+/ecommerce/[^/]+/(\d{4}-\d\d-\d\d)/', 1) AS DATE) AS business_date,
    size_bytes, digest AS md5
FROM landing_versions
WHERE is_latest AND feed IS NOT NULL AND business_date BETWEEN DATE '2026-01-01' AND DATE '2026-01-07'
