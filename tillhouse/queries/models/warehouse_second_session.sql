WITH stages(stage, loaded, built) AS (VALUES
    ('built', DATE '2026-01-20', DATE '2026-01-20'),
    ('loaded', DATE '9999-12-31', DATE '2026-01-20'),
    ('rebuilt', DATE '9999-12-31', DATE '9999-12-31')
),
current_loads AS (
    SELECT stage, feed, _src_file, _loaded_at
    FROM stages JOIN bronze_loads ON epoch_us(_loaded_at) <= epoch_us(loaded + INTERVAL 20 HOUR)
    QUALIFY row_number() OVER (
        PARTITION BY stage, feed, CASE WHEN feed = 'transaction' THEN _file_date END
        ORDER BY _file_date DESC NULLS LAST, _src_file DESC, _loaded_at DESC
    ) = 1
),
silver_rows AS (
    SELECT
        stage,
        count(*) FILTER (feed = 'transaction') AS silver_transactions,
        count(*) FILTER (feed = 'customer') AS silver_customers,
        count(*) FILTER (feed = 'product') AS silver_products,
        count(*) FILTER (feed = 'campaign') AS silver_campaigns
    FROM stages LEFT JOIN (current_loads JOIN bronze_provenance USING (feed, _src_file, _loaded_at)) USING (stage)
    GROUP BY stage
),
gold AS (
    SELECT
        stage,
        count(build_date) AS fact_rows,
        (sum(net_amount) FILTER (status = 'completed'))::DECIMAL(22, 2) AS revenue,
        count(*) FILTER (is_shown) AS orders,
        coalesce(100 * sum(net_amount) FILTER (is_shown), 0)::BIGINT AS cents
    FROM (SELECT stage, (SELECT max(build_date) FROM daily_builds WHERE build_date <= built) AS day FROM stages)
    LEFT JOIN (
        SELECT *, status = 'completed' AND order_date NOTNULL AND channel NOTNULL AS is_shown FROM fact_per_build
    ) ON build_date = day
    GROUP BY stage
)
SELECT
    silver_rows.*, fact_rows, revenue AS aggregate_revenue, revenue AS metric_revenue,
    format('{:,}', orders) AS orders_text,
    format('{:,}', sign(cents) * ((abs(cents) + 49 + abs(cents) // 100 % 2) // 100)) AS net_revenue_text
FROM silver_rows JOIN gold USING (stage)
