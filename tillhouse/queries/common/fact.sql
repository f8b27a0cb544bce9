-- The sales fact.
SELECT * FROM all_sales WHERE is_current
