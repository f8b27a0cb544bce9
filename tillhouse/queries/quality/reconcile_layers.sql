WITH completed AS (SELECT * FROM fact WHERE is_completed),
shown AS (SELECT * FROM completed WHERE order_date IS NOT NULL AND channel IS NOT NULL),
checks(check_name, wanted, found) AS (
    SELECT 'fact_rows', (SELECT count(*) FROM all_transactions WHERE is_current), count(*) FROM fact
    UNION ALL SELECT 'aggregate_revenue', (SELECT sum(net_amount) FROM completed), sum(net_revenue) FROM daily_sales
    UNION ALL SELECT 'aggregate_orders', (SELECT count(*) FROM completed), sum(orders)::BIGINT FROM daily_sales
    UNION ALL SELECT 'semantic_revenue', sum(net_amount), sum(net_amount) FROM completed
    UNION ALL SELECT 'dashboard_revenue', (SELECT sum(net_amount) FROM completed), sum(net_amount) FROM shown
    UNION ALL SELECT 'dashboard_orders', (SELECT count(*) FROM completed), count(*) FROM shown
)
SELECT
    check_name, coalesce(wanted, 0)::DECIMAL(22, 2) AS expected, coalesce(found, 0)::DECIMAL(22, 2) AS actual,
    (actual - expected)::DECIMAL(22, 2) AS difference, actual = expected AS agrees
FROM checks
