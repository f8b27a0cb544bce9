-- Each day's totals. Ratios are rounded in whole numbers, because DuckDB divides decimals as doubles.
SELECT
    order_date, orders, net::DECIMAL(22, 2) AS net_revenue,
    (sign(margin) * sign(net) * (((abs(margin) * 200000 + abs(net) * 100)::HUGEINT
        // nullif((abs(net) * 200)::HUGEINT, 0))::DECIMAL(30, 0) * 0.1))::DECIMAL(22, 1) AS margin_pct,
    (((lost * 2000 + n) // (n * 2))::DECIMAL(10, 0) * 0.1)::DECIMAL(4, 1) AS refund_cancel_pct
FROM (
    SELECT
        order_date,
        count(*) AS n,
        count(*) FILTER (is_completed) AS orders,
        count(*) FILTER (status = 'refunded' OR status = 'cancelled') AS lost,
        sum(CASE WHEN is_completed THEN net_amount ELSE 0 END) AS net,
        sum(CASE WHEN is_completed THEN margin_amount ELSE 0 END) AS margin
    FROM fact
    WHERE order_date IS NOT NULL
    GROUP BY order_date
)
