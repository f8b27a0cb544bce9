SELECT DISTINCT ON (transaction_id)
    transaction_id, if(_src_file = best_file, 'withdrawn', 'file_lost') AS reason,
    _src_file, _loaded_at, status, net_amount
FROM (
    SELECT *, max(_src_file) OVER (PARTITION BY _file_date) AS best_file
    FROM all_transactions
    QUALIFY NOT bool_or(is_current) OVER (PARTITION BY transaction_id)
)
WHERE transaction_id IS NOT NULL
ORDER BY transaction_id, _loaded_at DESC, _src_file DESC, _src_row_number DESC
