WITH totals AS (
    SELECT
        count(*) AS orders,
        coalesce(sum(net_amount), 0)::DECIMAL(22, 2) AS net_revenue,
        coalesce(sum(margin_amount), 0)::DECIMAL(22, 2) AS margin
    FROM fact
    WHERE is_completed AND order_date IS NOT NULL AND channel IS NOT NULL
),
-- Each figure is n / d steps of its last shown digit, in whole numbers so that a half is seen exactly.
ratios AS (
    SELECT 'net' AS figure, (net_revenue * 100)::HUGEINT AS n, 100::HUGEINT AS d FROM totals
    UNION ALL SELECT 'margin', (margin * 100000)::HUGEINT, (net_revenue * 100)::HUGEINT FROM totals
    UNION ALL SELECT 'average', (net_revenue * 100)::HUGEINT, orders FROM totals
),
shown AS (
    SELECT figure, coalesce(sign(n) * sign(d) * (q + (2 * r + q % 2 > abs(d))::INTEGER), 0)::BIGINT AS steps
    FROM (SELECT *, abs(n) // nullif(abs(d), 0) AS q, abs(n) % nullif(abs(d), 0) AS r FROM ratios)
)
SELECT
    *,
    coalesce(100 * margin::DOUBLE / nullif(net_revenue, 0)::DOUBLE, 0) AS margin_pct,
    coalesce(net_revenue::DOUBLE / nullif(orders, 0), 0) AS avg_order_value,
    format('{:,}', orders) AS orders_text,
    (SELECT if(steps < 0, '-', '') || format('{:,}', abs(steps)) FROM shown WHERE figure = 'net') AS net_revenue_text,
    (SELECT (steps * 0.1)::VARCHAR || '%' FROM shown WHERE figure = 'margin') AS margin_pct_text,
    (
        SELECT if(steps < 0, '-', '') || format('{:,}.{:02d}', abs(steps) // 100, abs(steps) % 100)
        FROM shown WHERE figure = 'average'
    ) AS avg_order_value_text
FROM totals
