WITH days AS (
    SELECT unnest(generate_series(min(_file_date), max(_file_date), INTERVAL 1 DAY))::DATE AS _file_date
    FROM bronze_loads
)
SELECT
    feed, _file_date AS business_date,
    count(DISTINCT _src_file) AS files, count(_src_file) AS loads, min(_loaded_at) AS first_loaded_at,
    CASE
        WHEN loads = 0 THEN 'missing'
        WHEN epoch_us(first_loaded_at) > epoch_us(_file_date + INTERVAL 44 HOUR) THEN 'late'
        ELSE 'on_time'
    END AS arrival
FROM (SELECT unnest(['transaction', 'customer', 'product', 'campaign']) AS feed, _file_date FROM days)
LEFT JOIN bronze_loads USING (feed, _file_date)
GROUP BY feed, _file_date
