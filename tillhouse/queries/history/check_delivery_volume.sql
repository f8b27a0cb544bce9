SELECT
    feed, _file_date AS business_date, _src_file, row_count,
    median(row_count) OVER (
        PARTITION BY feed ORDER BY _file_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    ) AS usual_rows,
    CASE
        WHEN usual_rows IS NULL THEN 'first'
        WHEN row_count < usual_rows / 2 THEN 'low'
        WHEN row_count > usual_rows * 2 THEN 'high'
        ELSE 'usual'
    END AS volume
FROM bronze_loads
NATURAL JOIN (SELECT feed, _src_file, _loaded_at, count(*) AS row_count FROM bronze_provenance GROUP BY ALL)
WHERE place = 1 AND _file_date IS NOT NULL
