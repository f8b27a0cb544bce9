-- Leaves out the summary, whose wording is free.
WITH days AS (
    SELECT state, env, order_date, count(*) AS fact_rows, count(*) FILTER (status = 'completed') AS orders
    FROM landed_fact
    GROUP BY ALL
),
passed AS (
    SELECT env FROM landed_fact WHERE state = 'early' GROUP BY env HAVING count(DISTINCT transaction_id) = count(*)
),
runs(run_no, fact_state, aggregate_state, summary_state) AS (VALUES
    (1, 'early', 'early', 'early'), (2, 'appended', 'early', 'early'),
    (3, 'appended', 'appended', 'early'), (4, 'appended', 'appended', 'appended')
),
gold AS (
    SELECT *, state = 'appended' OR env IN (FROM passed) AS was_built FROM runs, days
)
SELECT
    run_no, env, order_date,
    coalesce(sum(fact_rows) FILTER (state = fact_state), 0)::BIGINT AS fact_rows,
    coalesce(sum(orders) FILTER (state = aggregate_state AND was_built), 0)::BIGINT AS aggregate_orders,
    max(if(state = 'early', 1, 4)) FILTER (state = summary_state AND was_built AND order_date NOTNULL) AS summary_run
FROM gold
GROUP BY run_no, env, order_date
HAVING bool_or(state = fact_state) OR aggregate_orders > 0 OR summary_run NOTNULL
