-- Leaves out the wording of the error message.
SELECT object_path AS file_name, attempted_at AS last_load_time, feed, status, row_count, first_error_line
FROM automatic_attempts
WHERE attempted_at BETWEEN TIMESTAMP '2026-01-05 12:00:00' AND TIMESTAMP '2026-01-19 12:00:00'
