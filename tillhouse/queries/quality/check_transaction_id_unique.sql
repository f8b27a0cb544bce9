SELECT transaction_id, count(*) AS fact_rows, count(DISTINCT _src_file) AS files
FROM fact
GROUP BY transaction_id
HAVING count(transaction_id) > 1
