-- Leaves out the sentence, whose wording is free.
SELECT
    order_date,
    string_agg(channel || ': ' || net, '; ' ORDER BY channel) AS fact_lines,
    first(channel ORDER BY net DESC, channel) AS best_channel
FROM (
    SELECT order_date, channel, sum(net_amount) AS net
    FROM fact
    WHERE is_completed AND order_date IS NOT NULL AND channel IS NOT NULL AND net_amount IS NOT NULL
    GROUP BY GROUPING SETS ((order_date, channel), (channel))
)
GROUP BY order_date
