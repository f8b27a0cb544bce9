-- The fact that each daily build formed from the loads it could see.
WITH seen AS (
    SELECT build_date, feed, _src_file, _loaded_at
    FROM daily_builds JOIN bronze_loads ON epoch_us(_loaded_at) <= epoch_us(build_date + INTERVAL 20 HOUR)
    QUALIFY row_number() OVER (
        PARTITION BY build_date, feed, CASE WHEN feed = 'transaction' THEN _file_date END
        ORDER BY _file_date DESC NULLS LAST, _src_file DESC, _loaded_at DESC
    ) = 1
)
SELECT build_date, event_ts::DATE AS order_date, channel, category, status, net_amount
FROM (SELECT * FROM bronze_transaction NATURAL JOIN seen WHERE feed = 'transaction')
LEFT JOIN (SELECT build_date, customer_id FROM bronze_customer NATURAL JOIN seen WHERE feed = 'customer')
    USING (build_date, customer_id)
LEFT JOIN (SELECT build_date, product_id, category FROM bronze_product NATURAL JOIN seen WHERE feed = 'product')
    USING (build_date, product_id)
LEFT JOIN (SELECT build_date, campaign_id FROM bronze_campaign NATURAL JOIN seen WHERE feed = 'campaign')
    USING (build_date, campaign_id)
