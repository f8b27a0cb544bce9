-- States the exact numbers of buyers, which the job estimates.
SELECT
    ['day_channel', 'day', 'channel', 'all'][grouping(order_date, channel) + 1] AS grain,
    order_date, channel, count(*) AS orders, count(DISTINCT customer_id) AS buyers
FROM (SELECT *, event_ts::DATE AS order_date FROM all_transactions WHERE is_current AND status = 'completed')
GROUP BY CUBE (order_date, channel)
