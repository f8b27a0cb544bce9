SELECT
    _file_date, event_ts::DATE AS order_date, _src_file, (_file_date - event_ts::DATE)::INTEGER AS days_late,
    count(*) AS transactions,
    (sum(net_amount) FILTER (status = 'completed'))::DECIMAL(22, 2) AS net_revenue
FROM all_transactions
WHERE is_current
GROUP BY 1, 2, 3, 4
