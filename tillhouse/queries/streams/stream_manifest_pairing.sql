SELECT
    regexp_replace(object_path, '[.]ctrl$', '.csv') AS data_path,
    min(received_at) FILTER (ends_with(object_path, '.csv')) AS data_received_at,
    min(received_at) FILTER (ends_with(object_path, '.ctrl')) AS manifest_received_at,
    CASE
        WHEN data_received_at IS NULL THEN 'awaiting_data'
        WHEN manifest_received_at IS NULL THEN 'awaiting_manifest'
        ELSE 'complete'
    END AS pairing
FROM landing_notices
WHERE regexp_full_match(object_path, '(?s)[^/]+/ecommerce/(transaction|customer|product|campaign)/.*[.](csv|ctrl)')
GROUP BY data_path
