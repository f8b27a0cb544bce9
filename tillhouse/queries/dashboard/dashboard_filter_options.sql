SELECT
    filter_name,
    (row_number() OVER (PARTITION BY filter_name ORDER BY option_value NULLS LAST))::INTEGER AS position,
    option_value
FROM (
    SELECT 'channel' AS filter_name, channel AS option_value FROM fact
    UNION SELECT 'status', status FROM fact
    UNION SELECT 'date_from', min(order_date)::VARCHAR FROM fact
    UNION SELECT 'date_to', max(order_date)::VARCHAR FROM fact
)
