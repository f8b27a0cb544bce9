SELECT * EXCLUDE (place, is_current) FROM all_customers WHERE is_current
