SELECT
    feed, _src_file, kept_loaded_at,
    count(*) FILTER (_loaded_at = kept_loaded_at) AS rows_kept,
    count(DISTINCT _loaded_at) - 1 AS loads_removed,
    count(*) FILTER (_loaded_at < kept_loaded_at) AS rows_removed
FROM (SELECT *, max(_loaded_at) OVER (PARTITION BY feed, _src_file) AS kept_loaded_at FROM bronze_provenance)
GROUP BY feed, _src_file, kept_loaded_at
