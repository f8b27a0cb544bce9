WITH sales AS (
    SELECT
        *,
        build_date = (SELECT max(build_date) FROM daily_builds WHERE build_date <= DATE '2026-01-20') AS is_then,
        build_date = (SELECT max(build_date) FROM daily_builds) AS is_now
    FROM fact_per_build
    WHERE status = 'completed' AND order_date < DATE '2026-01-20'
)
SELECT
    order_date, category,
    count(*) FILTER (is_then) AS orders_then,
    count(*) FILTER (is_now) AS orders_now,
    coalesce(sum(net_amount) FILTER (is_then), 0)::DECIMAL(22, 2) AS net_then,
    coalesce(sum(net_amount) FILTER (is_now), 0)::DECIMAL(22, 2) AS net_now,
    (net_now - net_then)::DECIMAL(22, 2) AS net_change
FROM sales
GROUP BY order_date, category
HAVING orders_then != orders_now OR net_change != 0
