WITH routed AS (
    SELECT
        regexp_extract(object_path, '^[^/]+/ecommerce/(transaction|customer|product|campaign)/', 1) AS feed,
        CASE
            WHEN feed != '' AND ends_with(object_path, '.csv') THEN feed
            WHEN feed != '' AND ends_with(object_path, '.ctrl') THEN 'manifest'
            ELSE 'ignored'
        END AS route,
        date_trunc('hour', received_at) AS hour_start,
        row_number() OVER (PARTITION BY object_path, modified_at ORDER BY received_at) AS turn
    FROM landing_notices
)
SELECT
    route, hour_start, count(*) AS notices,
    count(*) FILTER (turn = 1) AS new_objects, count(*) FILTER (turn > 1) AS repeats
FROM routed
GROUP BY route, hour_start
