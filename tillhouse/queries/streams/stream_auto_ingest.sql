SELECT object_path, attempted_at, feed, modified_at, status, row_count AS bronze_rows FROM automatic_attempts
