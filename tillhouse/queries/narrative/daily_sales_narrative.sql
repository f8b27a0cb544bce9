-- Leaves out the summary and its time, which are free for a new day.
SELECT
    t.order_date, true AS is_new, orders, net_revenue, margin_pct, refund_cancel_pct,
    channels.val AS top_channel, categories.val AS top_category
FROM totals_per_day t
LEFT JOIN winners_per_day channels ON channels.order_date = t.order_date AND channels.dim = 'channel'
LEFT JOIN winners_per_day categories ON categories.order_date = t.order_date AND categories.dim = 'category'
WHERE t.order_date NOT IN (SELECT order_date FROM stored_summaries)
UNION ALL BY NAME
SELECT order_date, false AS is_new FROM stored_summaries
