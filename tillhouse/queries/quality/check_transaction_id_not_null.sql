SELECT _src_file, event_ts, customer_id, product_id, status, net_amount FROM fact WHERE transaction_id IS NULL
