WITH metrics AS (
    SELECT names[1] AS name, unnest(names) AS term FROM (VALUES
        (['net_revenue', 'revenue', 'sales', 'turnover']), (['order_count', 'orders', 'number of orders']),
        (['total_margin']), (['transaction_count'])
    ) AS t(names)
),
dimensions AS (
    SELECT names[1] AS name, unnest(names) AS term FROM (VALUES
        (['order_date', 'date', 'day']), (['order_hour', 'hour']), (['status']), (['channel', 'sales channel']),
        (['payment_method']), (['customer_tier', 'loyalty tier', 'membership tier']), (['customer_state', 'state']),
        (['category', 'product category']), (['brand']), (['product_name', 'product']),
        (['campaign_name', 'campaign', 'promotion'])
    ) AS t(names)
),
requests AS (
    SELECT
        request_id, m.name AS metric, g.name AS dimension, f.name AS filtered, filter_value,
        m.name IS NOT NULL AND (group_term IS NULL) = (g.name IS NULL)
            AND (filter_term IS NULL) = (f.name IS NULL) AS ok
    FROM metric_requests
    LEFT JOIN metrics m ON m.term = lower(trim(metric_term, ' '))
    LEFT JOIN dimensions g ON g.term = lower(trim(group_term, ' '))
    LEFT JOIN dimensions f ON f.term = lower(trim(filter_term, ' '))
),
served AS (
    SELECT request_id, metric, r.dimension, is_completed, net_amount, margin_amount, transaction_id, CASE r.dimension
        WHEN 'order_date' THEN order_date::VARCHAR WHEN 'order_hour' THEN order_hour::VARCHAR
        WHEN 'status' THEN status WHEN 'channel' THEN channel WHEN 'payment_method' THEN payment_method
        WHEN 'customer_tier' THEN customer_tier WHEN 'customer_state' THEN customer_state
        WHEN 'category' THEN category WHEN 'brand' THEN brand WHEN 'product_name' THEN product_name
        WHEN 'campaign_name' THEN campaign_name
    END AS group_value
    FROM requests r
    LEFT JOIN fact_by_dimension f
        ON f.dimension = coalesce(filtered, 'all') AND (filtered IS NULL OR dimension_value = filter_value)
    WHERE ok AND (f.dimension IS NOT NULL OR r.dimension IS NULL)
)
SELECT request_id, 'ok' AS outcome, metric, dimension, group_value, CASE metric
    WHEN 'net_revenue' THEN sum(net_amount) FILTER (is_completed)
    WHEN 'order_count' THEN count(*) FILTER (is_completed)
    WHEN 'total_margin' THEN sum(margin_amount) FILTER (is_completed)
    ELSE count(transaction_id)
END::DECIMAL(22, 2) AS metric_value
FROM served
GROUP BY request_id, metric, dimension, group_value
UNION ALL BY NAME
SELECT request_id, 'unknown_term' AS outcome FROM requests WHERE NOT ok
