SELECT
    feed, _src_file, _src_file_checksum, _loaded_at, p._file_date, count(*) AS row_count,
    CASE
        WHEN is_current THEN 'current'
        WHEN _loaded_at < max(_loaded_at) OVER (PARTITION BY feed, _src_file) THEN 'reloaded'
        ELSE 'outranked'
    END AS standing
FROM bronze_provenance p JOIN bronze_loads USING (feed, _src_file, _loaded_at)
GROUP BY feed, _src_file, _src_file_checksum, _loaded_at, p._file_date, is_current
