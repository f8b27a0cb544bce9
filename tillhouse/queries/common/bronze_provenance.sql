-- The provenance of every bronze row, with its feed and the date in its path.
SELECT *, try_cast(regexp_extract(_src_file, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS _file_date
FROM (
    SELECT 'transaction' AS feed, COLUMNS('^_') FROM bronze_transaction
    UNION ALL SELECT 'customer', COLUMNS('^_') FROM bronze_customer
    UNION ALL SELECT 'product', COLUMNS('^_') FROM bronze_product
    UNION ALL SELECT 'campaign', COLUMNS('^_') FROM bronze_campaign
)
