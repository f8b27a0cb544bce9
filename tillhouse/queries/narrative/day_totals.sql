SELECT * FROM totals_per_day
