-- Leaves out the checksum and the load time, which are the loader's own.
SELECT
    f[1] AS transaction_id, f[2]::TIMESTAMP AS event_ts, f[3]::BIGINT AS customer_id, f[4]::BIGINT AS product_id,
    f[5]::BIGINT AS campaign_id, f[6]::BIGINT AS quantity, f[7]::DECIMAL(12, 2) AS unit_price,
    f[8]::DECIMAL(12, 2) AS unit_cost, f[9]::DECIMAL(5, 4) AS discount_pct, f[10]::DECIMAL(12, 2) AS gross_amount,
    f[11]::DECIMAL(12, 2) AS net_amount, f[12]::DECIMAL(12, 2) AS margin_amount, f[13] AS currency,
    f[14] AS payment_method, f[15] AS channel, f[16] AS status,
    object_path AS _src_file, record_no AS _src_row_number, modified_at AS _src_file_modified
FROM good_records
WHERE layout = 'transaction' AND is_latest
