SELECT (row_number() OVER (
    ORDER BY net_revenue DESC NULLS LAST, product_name NULLS LAST, brand NULLS LAST, category NULLS LAST
))::INTEGER AS position, *
FROM (
    SELECT product_name, brand, category, sum(quantity)::BIGINT AS units, sum(net_amount)::DECIMAL(22, 2) AS net_revenue
    FROM fact
    WHERE is_completed AND order_date IS NOT NULL AND channel IS NOT NULL
    GROUP BY product_name, brand, category
)
QUALIFY position <= 10
