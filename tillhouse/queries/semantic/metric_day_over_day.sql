WITH days AS (
    SELECT order_date, (sum(net_amount) FILTER (is_completed))::DECIMAL(22, 2) AS net
    FROM fact WHERE order_date IS NOT NULL GROUP BY order_date
)
SELECT
    d.order_date, d.net AS net_revenue, p.net AS previous_revenue, (d.net - p.net)::DECIMAL(22, 2) AS revenue_change,
    (sign(revenue_change) * sign(p.net) * (((abs(revenue_change) * 200000 + abs(p.net) * 100)::HUGEINT
        // nullif((abs(p.net) * 200)::HUGEINT, 0))::DECIMAL(30, 0) * 0.1))::DECIMAL(22, 1) AS change_pct
FROM days d LEFT JOIN days p ON p.order_date = d.order_date - 1
