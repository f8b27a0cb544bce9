WITH members AS (
    SELECT * FROM all_customers
    WHERE place = 1
    QUALIFY row_number() OVER (PARTITION BY _file_date, customer_id ORDER BY _src_row_number) = 1
),
sales AS (
    SELECT customer_id, net_amount, (
        SELECT max(l._file_date) FROM bronze_loads l WHERE feed = 'customer' AND l._file_date <= t.event_ts::DATE
    ) AS in_force
    FROM all_transactions t
    WHERE is_current AND status = 'completed'
)
SELECT
    sold.tier AS tier_at_sale, today.tier AS tier_now,
    count(*) AS orders, sum(net_amount)::DECIMAL(22, 2) AS net_revenue
FROM sales
LEFT JOIN members sold ON sold.customer_id = sales.customer_id AND sold._file_date = in_force
LEFT JOIN members today ON today.customer_id = sales.customer_id AND today.is_current
GROUP BY 1, 2
