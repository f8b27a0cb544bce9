WITH snapshots AS (
    SELECT _file_date, row_number() OVER by_date AS turn, lead(_file_date) OVER by_date AS next_date
    FROM bronze_loads
    WHERE feed = 'customer' AND place = 1 AND _file_date IS NOT NULL
    WINDOW by_date AS (ORDER BY _file_date)
),
members AS (
    SELECT * FROM all_customers JOIN snapshots USING (_file_date)
    WHERE place = 1 AND customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY _file_date, customer_id ORDER BY _src_row_number) = 1
)
SELECT customer_id, min(_file_date) AS valid_from, list(next_date ORDER BY turn)[-1] AS valid_to, tier, state, city
FROM (
    SELECT *, turn - row_number() OVER (PARTITION BY customer_id, tier, state, city ORDER BY turn) AS run
    FROM members
)
GROUP BY customer_id, tier, state, city, run
