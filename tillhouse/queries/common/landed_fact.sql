-- Each environment's fact in five states of bronze: the 'original' files; the 'latest' files; the originals once
-- 'corrected' by reloading the transactions of 1 to 4 January; the files as they were 'early', on the evening of
-- 5 January; and those with the later versions 'appended'.
WITH reloaded AS (
    SELECT object_path FROM data_files
    WHERE feed = 'transaction' AND is_latest
        AND regexp_full_match(object_path, '.*transaction/2026-01-0[1-4]/.*[.]csv')
    QUALIFY bool_and(status = 'loaded') OVER (PARTITION BY env) AND row_count > 0
),
early AS (
    SELECT object_path, max(modified_at) AS modified_at FROM data_files
    WHERE modified_at <= TIMESTAMP '2026-01-05 20:00:00'
    GROUP BY object_path
),
held AS (
    SELECT 'original' AS state, * FROM good_records WHERE is_original
    UNION ALL SELECT 'latest', * FROM good_records WHERE is_latest
    UNION ALL SELECT 'corrected', * FROM good_records
    WHERE CASE WHEN object_path IN (SELECT object_path FROM reloaded) THEN is_latest ELSE is_original END
    UNION ALL SELECT 'early', * FROM good_records SEMI JOIN early USING (object_path, modified_at)
    UNION ALL SELECT 'appended', * FROM good_records WHERE is_latest OR (object_path, modified_at) IN (FROM early)
),
silver AS (
    SELECT * FROM held
    WHERE layout = feed
    QUALIFY rank() OVER (
        PARTITION BY state, env, feed, CASE WHEN feed = 'transaction' THEN file_date END
        ORDER BY file_date DESC NULLS LAST, object_path DESC, modified_at DESC
    ) = 1
),
members AS (SELECT state, env, feed, try_cast(f[1] AS BIGINT) AS id, f[4] AS category FROM silver)
SELECT
    t.state, t.env, f[1] AS transaction_id, try_cast(f[2] AS TIMESTAMP)::DATE AS order_date, f[15] AS channel,
    f[16] AS status, p.category, try_cast(f[6] AS BIGINT) AS quantity,
    try_cast(f[10] AS DECIMAL(12, 2)) AS gross_amount,
    try_cast(f[11] AS DECIMAL(12, 2)) AS net_amount, try_cast(f[12] AS DECIMAL(12, 2)) AS margin_amount
FROM silver t
LEFT JOIN members c ON c.feed = 'customer' AND c.state = t.state AND c.env = t.env AND c.id = try_cast(f[3] AS BIGINT)
LEFT JOIN members p ON p.feed = 'product' AND p.state = t.state AND p.env = t.env AND p.id = try_cast(f[4] AS BIGINT)
LEFT JOIN members k ON k.feed = 'campaign' AND k.state = t.state AND k.env = t.env AND k.id = try_cast(f[5] AS BIGINT)
WHERE t.feed = 'transaction'
