SELECT * EXCLUDE (place, is_current) FROM all_transactions WHERE is_current
