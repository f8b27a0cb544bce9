-- Each day's best channel and best category.
SELECT DISTINCT ON (order_date, dim)
    order_date, dim, val, net,
    (sign(net) * ((((abs(net) * 200)::HUGEINT + orders) // (orders * 2))::DECIMAL(30, 0) * 0.01))::DECIMAL(22, 2) AS aov
FROM totals_per_value
WHERE order_date IS NOT NULL
ORDER BY order_date, dim, net DESC NULLS LAST, val NULLS LAST
