SELECT * FROM totals_per_value
