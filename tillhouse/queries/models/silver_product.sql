SELECT * EXCLUDE (place, is_current) FROM all_products WHERE is_current
