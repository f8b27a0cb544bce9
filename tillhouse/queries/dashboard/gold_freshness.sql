SELECT count(*) AS n, max(event_ts) AS latest FROM fact
