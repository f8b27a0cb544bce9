-- Every load, its place among the loads of its day, and whether it supplies current rows.
SELECT
    *,
    row_number() OVER (PARTITION BY feed, _file_date ORDER BY _src_file DESC, _loaded_at DESC) AS place,
    CASE WHEN feed = 'transaction' THEN place ELSE
        row_number() OVER (PARTITION BY feed ORDER BY _file_date DESC NULLS LAST, _src_file DESC, _loaded_at DESC)
    END = 1 AS is_current
FROM (SELECT DISTINCT feed, _src_file, _loaded_at, _file_date FROM bronze_provenance)
