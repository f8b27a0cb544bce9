SELECT * FROM (
    SELECT order_date, 1 AS line_no, printf(
        'Total: net revenue %s AUD from %d completed orders; margin %s%%.',
        net_revenue::VARCHAR, orders, margin_pct::VARCHAR
    ) AS line
    FROM totals_per_day
    UNION ALL
    SELECT order_date, 2, printf('Refunded or cancelled: %s%% of all transactions.', refund_cancel_pct::VARCHAR)
    FROM totals_per_day
    UNION ALL
    SELECT order_date, if(dim = 'channel', 3, 4), printf(
        'Top %s: %s with %s AUD net revenue (average order %s AUD).', dim, val, net::VARCHAR, aov::VARCHAR
    )
    FROM winners_per_day
)
WHERE line IS NOT NULL
