-- States the exact distinct counts, which the job estimates.
SELECT
    _src_file, _loaded_at, column_name, count(*) AS row_count, count(*) - count(text) AS null_count,
    count(DISTINCT text) AS distinct_values
FROM (
    SELECT
        _src_file, _loaded_at,
        unnest([
            'transaction_id', 'event_ts', 'customer_id', 'product_id', 'campaign_id', 'net_amount', 'channel', 'status'
        ]) AS column_name,
        unnest([
            transaction_id, event_ts::VARCHAR, customer_id::VARCHAR, product_id::VARCHAR, campaign_id::VARCHAR,
            net_amount::VARCHAR, channel, status
        ]) AS text
    FROM bronze_transaction
)
GROUP BY _src_file, _loaded_at, column_name
