-- Every record under each layout that applies to its file, with its fault if it has one.
SELECT
    layout, r.object_path, r.modified_at, line_no, line_text, record_no, f,
    CASE WHEN len(f) = width THEN arg_min(column_name, position) FILTER (NOT CASE type
        WHEN 'bigint' THEN regexp_full_match(f[position], '[+-]?[0-9]+') AND try_cast(f[position] AS BIGINT) IS NOT NULL
        WHEN 'decimal' THEN regexp_full_match(f[position], '[+-]?[0-9]+([.][0-9]+)?')
            AND coalesce(abs(try_cast(f[position] AS DECIMAL(38, 24))) < bound::DECIMAL(38, 24), false)
        WHEN 'boolean' THEN lower(f[position]) IN ('true', 'false')
        WHEN 'date' THEN regexp_full_match(f[position], '\d{4}-\d\d-\d\d') AND try_cast(f[position] AS DATE) IS NOT NULL
        ELSE regexp_full_match(f[position], '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d([.]\d{1,6})?')
            AND try_cast(f[position] AS TIMESTAMP) IS NOT NULL
    END AND f[position] IS NOT NULL) END AS misfit,
    CASE WHEN len(f) IS DISTINCT FROM width THEN 'layout' WHEN misfit IS NOT NULL THEN 'value' END AS error_kind
FROM landing_records r
JOIN landing_versions v USING (object_path, modified_at)
JOIN record_layouts l ON ends_with(r.object_path, suffix) AND v.folder = coalesce(l.folder, v.feed)
GROUP BY layout, r.object_path, r.modified_at, line_no, line_text, record_no, f, width
