WITH selected AS (
    SELECT * FROM fact
    WHERE order_date BETWEEN DATE '2026-01-05' AND DATE '2026-01-25'
        AND channel IN ('web', 'mobile_app', 'in_store') AND status IN ('completed', 'refunded')
),
totals AS (
    SELECT count(*) AS orders, coalesce(sum(net_amount), 0) AS net, coalesce(sum(margin_amount), 0) AS margin
    FROM selected
),
-- Each ratio is n / d steps, in whole numbers so that a half is seen exactly.
ratios AS (
    SELECT 'margin_pct' AS label, (margin * 100000)::HUGEINT AS n, (net * 100)::HUGEINT AS d, 0.1 AS step FROM totals
    UNION ALL SELECT 'avg_order_value', (net * 100)::HUGEINT, orders, 0.01 FROM totals
)
SELECT panel, label, amount::DECIMAL(22, 2) AS amount
FROM (
    SELECT 'day' AS panel, order_date::VARCHAR AS label, sum(net_amount) AS amount FROM selected GROUP BY ALL
    UNION ALL SELECT 'hour', order_hour::VARCHAR, sum(net_amount) FROM selected GROUP BY ALL
    UNION ALL SELECT 'category', category, sum(net_amount) FROM selected GROUP BY ALL
    UNION ALL SELECT 'tier', customer_tier, sum(net_amount) FROM selected GROUP BY ALL
    UNION ALL SELECT 'channel', channel, count(*) FROM selected GROUP BY ALL
    UNION ALL SELECT 'kpi', 'orders', orders FROM totals
    UNION ALL SELECT 'kpi', 'net_revenue', net FROM totals
    UNION ALL
    SELECT 'kpi', label, coalesce(sign(n) * sign(d) * (q + (2 * r + q % 2 > abs(d))::INTEGER), 0)::DECIMAL(30, 0) * step
    FROM (SELECT *, abs(n) // nullif(abs(d), 0) AS q, abs(n) % nullif(abs(d), 0) AS r FROM ratios)
)
