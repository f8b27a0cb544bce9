-- The fact of the transactions loaded by the build of 20 January, under today's snapshots.
SELECT * FROM all_sales
WHERE _loaded_at <= TIMESTAMPTZ '2026-01-20 20:00:00+00'
QUALIFY rank() OVER (PARTITION BY _file_date ORDER BY _src_file DESC, _loaded_at DESC) = 1
