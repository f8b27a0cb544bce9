-- States the rows to score, their outcome, and the score to beat: the channel's earlier share of lost sales.
WITH sales AS (
    SELECT *, CASE WHEN status IN ('refunded', 'cancelled') THEN 1 WHEN status = 'completed' THEN 0 END AS lost
    FROM all_transactions WHERE is_current
),
training AS (SELECT * FROM sales WHERE event_ts < TIMESTAMP '2026-01-25')
SELECT _src_file, _src_row_number, transaction_id, lost, coalesce(
    (SELECT avg(lost) FROM training WHERE training.channel IS NOT DISTINCT FROM sales.channel),
    (SELECT avg(lost) FROM training)
) AS baseline
FROM sales
WHERE event_ts >= TIMESTAMP '2026-01-25'
