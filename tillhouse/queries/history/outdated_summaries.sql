WITH seen AS (
    SELECT order_date, _src_file, _loaded_at, true AS was_current
    FROM stored_summaries JOIN bronze_loads ON feed = 'transaction' AND _loaded_at <= generated_at
    QUALIFY row_number() OVER (PARTITION BY order_date, _file_date ORDER BY _src_file DESC, _loaded_at DESC) = 1
),
sales AS (
    SELECT * EXCLUDE (summary, _src_file, _src_row_number, _src_file_checksum, _src_file_modified, _loaded_at)
    FROM (SELECT b.*, is_current, event_ts::DATE AS order_date
          FROM bronze_transaction b NATURAL JOIN bronze_loads WHERE feed = 'transaction')
    JOIN stored_summaries USING (order_date)
    LEFT JOIN seen USING (order_date, _src_file, _loaded_at)
),
earlier AS (SELECT * EXCLUDE (is_current, was_current) FROM sales WHERE was_current),
today AS (SELECT * EXCLUDE (is_current, was_current) FROM sales WHERE is_current),
changes AS (
    SELECT *, true AS added FROM (SELECT * FROM today EXCEPT ALL SELECT * FROM earlier)
    UNION ALL SELECT *, false FROM (SELECT * FROM earlier EXCEPT ALL SELECT * FROM today)
)
SELECT order_date, generated_at, count(*) FILTER (added) AS rows_added, count(*) FILTER (NOT added) AS rows_withdrawn
FROM changes
GROUP BY order_date, generated_at
