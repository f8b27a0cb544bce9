SELECT
    feed,
    count(*) AS loads,
    count(*) FILTER (delay > 120) AS slow_loads,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_seconds,
    max(delay) AS max_seconds,
    first(_src_file ORDER BY delay DESC, _src_file) AS slowest_file
FROM (
    SELECT feed, _src_file, floor((epoch_us(_loaded_at) - epoch_us(min(_src_file_modified))) / 1e6)::BIGINT AS delay
    FROM bronze_provenance
    GROUP BY feed, _src_file, _loaded_at
)
GROUP BY feed
