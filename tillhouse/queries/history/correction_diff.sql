WITH compared AS (
    SELECT _file_date, transaction_id, place, net_amount, struct_pack(
        event_ts, customer_id, product_id, campaign_id, quantity, unit_price, unit_cost, discount_pct,
        gross_amount, net_amount, margin_amount, currency, payment_method, channel, status
    ) AS content
    FROM all_transactions
    QUALIFY place <= 2 AND max(place) OVER (PARTITION BY _file_date) > 1
),
ids AS (
    SELECT
        _file_date, transaction_id,
        count(*) FILTER (place = 2) AS rows_before,
        count(*) FILTER (place = 1) AS rows_after,
        (sum(net_amount) FILTER (place = 2))::DECIMAL(22, 2) AS net_before,
        (sum(net_amount) FILTER (place = 1))::DECIMAL(22, 2) AS net_after
    FROM compared
    GROUP BY _file_date, transaction_id
    HAVING list(content ORDER BY content) FILTER (place = 1)
        IS DISTINCT FROM list(content ORDER BY content) FILTER (place = 2)
)
SELECT
    _file_date, transaction_id,
    CASE WHEN rows_before = 0 THEN 'added' WHEN rows_after = 0 THEN 'removed' ELSE 'changed' END AS change_kind,
    rows_before, rows_after, net_before, net_after
FROM ids
