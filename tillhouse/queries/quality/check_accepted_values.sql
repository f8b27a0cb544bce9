SELECT column_name, found_value, count(*) AS fact_rows, sum(net_amount)::DECIMAL(22, 2) AS net_amount
FROM fact UNPIVOT (found_value FOR column_name IN (status, channel, payment_method, customer_tier, currency))
WHERE NOT list_contains(CASE column_name
    WHEN 'status' THEN ['completed', 'cancelled', 'refunded', 'pending']
    WHEN 'channel' THEN ['web', 'mobile_app', 'marketplace', 'in_store', 'phone']
    WHEN 'payment_method'
        THEN ['credit_card', 'debit_card', 'paypal', 'buy_now_pay_later', 'bank_transfer', 'gift_card']
    WHEN 'customer_tier' THEN ['bronze', 'silver', 'gold', 'platinum']
    ELSE ['AUD']
END, found_value)
GROUP BY column_name, found_value
