SELECT dimension, missing_id, count(*) AS transactions, sum(net_amount)::DECIMAL(22, 2) AS net_amount
FROM (
    SELECT
        unnest(['customer', 'product', 'campaign']) AS dimension,
        unnest([customer_id, product_id, campaign_id]) AS missing_id,
        net_amount
    FROM all_transactions WHERE is_current
)
WHERE missing_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM all_members WHERE is_current AND feed = dimension AND member_id = missing_id)
GROUP BY dimension, missing_id
