SELECT * FROM winners_per_day
