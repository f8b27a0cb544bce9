SELECT (row_number() OVER (ORDER BY order_date DESC))::INTEGER AS position, order_date, summary FROM stored_summaries
