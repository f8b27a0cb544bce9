SELECT
    f._file_date,
    CASE
        WHEN e._src_file IS NULL THEN 'added'
        WHEN e._src_file = f._src_file AND e._loaded_at = f._loaded_at THEN 'kept'
        ELSE 'replaced'
    END AS action,
    f._src_file, count(*) AS fact_rows, sum(net_amount)::DECIMAL(22, 2) AS net_amount
FROM fact f
LEFT JOIN (SELECT DISTINCT _file_date, _src_file, _loaded_at FROM earlier_fact) e
    ON e._file_date IS NOT DISTINCT FROM f._file_date
GROUP BY ALL
