WITH tests AS (
    SELECT 'not_null_transaction_id' AS node, count(*) AS faults FROM fact WHERE transaction_id IS NULL
    UNION ALL
    SELECT 'unique_transaction_id', count(*)
    FROM (SELECT 1 FROM fact GROUP BY transaction_id HAVING count(transaction_id) > 1)
),
dependent AS (
    SELECT 'agg_daily_sales' AS node, count(*) AS n FROM daily_sales
    UNION ALL
    SELECT 'daily_sales_narrative', count(order_date)
    FROM (SELECT order_date FROM fact UNION SELECT order_date FROM stored_summaries)
)
SELECT 'silver_transaction' AS node, 'success' AS status, count(*) AS row_count FROM all_transactions WHERE is_current
UNION ALL SELECT 'silver_customer', 'success', count(*) FROM all_customers WHERE is_current
UNION ALL SELECT 'silver_product', 'success', count(*) FROM all_products WHERE is_current
UNION ALL SELECT 'silver_campaign', 'success', count(*) FROM all_campaigns WHERE is_current
UNION ALL SELECT 'fct_sales', 'success', count(*) FROM fact
UNION ALL SELECT node, if(faults = 0, 'pass', 'fail'), faults FROM tests
UNION ALL
SELECT node, if(passed, 'success', 'skipped'), if(passed, n, NULL)
FROM (SELECT *, (SELECT max(faults) = 0 FROM tests) AS passed FROM dependent)
