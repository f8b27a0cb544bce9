SELECT * EXCLUDE (place, is_current) FROM all_campaigns WHERE is_current
