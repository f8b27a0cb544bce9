-- Leaves out the summary and its time, which are free.
SELECT order_date, order_date IN (SELECT order_date FROM stored_summaries) AS was_stored, orders, net_revenue
FROM totals_per_day
