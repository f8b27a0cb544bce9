-- Leaves out the summary, whose wording is free, and lists instead the sales that it may speak of.
WITH builds(build_no, seen_until) AS (VALUES
    (1, TIMESTAMPTZ '2026-01-10 20:00:00+00'), (2, TIMESTAMPTZ '2026-01-20 20:00:00+00'),
    (3, TIMESTAMPTZ '2026-01-30 20:00:00+00'), (4, TIMESTAMPTZ 'infinity')
),
seen AS (
    SELECT * FROM builds JOIN all_sales ON _loaded_at <= seen_until
    QUALIFY rank() OVER (PARTITION BY build_no, _file_date ORDER BY _src_file DESC, _loaded_at DESC) = 1
)
SELECT
    order_date, build_no, count(*) FILTER (is_completed) AS orders,
    sum(CASE WHEN is_completed THEN net_amount ELSE 0 END)::DECIMAL(22, 2) AS net_revenue,
    list(struct_pack(status, channel, category, net_amount, margin_amount)) AS sales
FROM seen
WHERE order_date IS NOT NULL
GROUP BY order_date, build_no
QUALIFY build_no = min(build_no) OVER (PARTITION BY order_date)
