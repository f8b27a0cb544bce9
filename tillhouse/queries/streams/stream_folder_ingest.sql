WITH RECURSIVE arrivals AS (SELECT * FROM folder_arrivals SEMI JOIN landing_versions USING (object_path, modified_at)),
looks AS (SELECT max(arrived_at) AS look FROM arrivals GROUP BY arrived_at::DATE),
seen AS (
    SELECT look, file_path, object_path, modified_at
    FROM looks JOIN arrivals ON arrived_at <= look
    WHERE regexp_matches(file_path, '^[^/]+/ecommerce/(transaction|customer|product|campaign)/')
        AND ends_with(file_path, '.csv')
    QUALIFY row_number() OVER (PARTITION BY look, file_path ORDER BY arrived_at DESC, arrival_id DESC) = 1
),
successors AS (
    SELECT a.file_path, a.look, min(b.look) AS next_look
    FROM seen a
    JOIN seen b ON a.file_path = b.file_path AND b.look >= a.look + INTERVAL 14 DAY AND b.modified_at != a.modified_at
    GROUP BY ALL
),
taken AS (
    SELECT file_path, min(look) AS look FROM seen GROUP BY file_path
    UNION ALL
    SELECT file_path, next_look FROM taken JOIN successors USING (file_path, look)
)
-- A copy is judged as its original is, which holds while it lies in the folder of the same feed.
SELECT file_path AS object_path, look AS attempted_at, feed, modified_at, status, row_count AS bronze_rows
FROM taken JOIN seen USING (file_path, look) JOIN data_files USING (object_path, modified_at)
