-- The automatic loader's attempts: each path's first notice, then the first one 14 days after the last attempt.
WITH RECURSIVE announced AS (
    SELECT *, row_number() OVER (PARTITION BY object_path ORDER BY received_at, modified_at) AS turn
    FROM landing_notices JOIN data_files USING (object_path, modified_at)
),
successors AS (
    SELECT a.object_path, a.turn, min(b.turn) AS next_turn
    FROM announced a
    JOIN announced b ON a.object_path = b.object_path AND b.received_at >= a.received_at + INTERVAL 14 DAY
    GROUP BY ALL
),
taken AS (
    SELECT object_path, turn FROM announced WHERE turn = 1
    UNION ALL
    SELECT object_path, next_turn FROM taken JOIN successors USING (object_path, turn)
)
SELECT *, received_at AS attempted_at FROM announced JOIN taken USING (object_path, turn)
