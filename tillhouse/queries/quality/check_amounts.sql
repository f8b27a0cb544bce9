SELECT * FROM (
    SELECT
        _src_file, _src_row_number, transaction_id,
        unnest(['gross_amount', 'net_amount', 'margin_amount']) AS column_name,
        unnest([gross_amount, net_amount, margin_amount]) AS stated,
        unnest([
            quantity::DECIMAL(20, 0) * unit_price,
            round(gross_amount::DECIMAL(22, 2) * (1 - discount_pct), 2),
            net_amount - quantity::DECIMAL(20, 0) * unit_cost
        ])::DECIMAL(34, 2) AS expected
    FROM all_transactions WHERE is_current
)
WHERE abs(stated - expected) > 0.01
