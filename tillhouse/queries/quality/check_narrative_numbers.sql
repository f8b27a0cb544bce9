WITH figures AS (
    SELECT order_date, unnest([orders, net_revenue, margin_pct, refund_cancel_pct]) AS figure FROM totals_per_day
    UNION ALL SELECT order_date, unnest([net, aov]) FROM winners_per_day
),
quoted AS (
    SELECT order_date, generate_subscripts(numbers, 1)::INTEGER AS position, unnest(numbers) AS number_text
    FROM (SELECT *, regexp_extract_all(summary, '[0-9]+(,[0-9]{3})*([.][0-9]+)?') AS numbers FROM stored_summaries)
)
SELECT *, EXISTS (
    SELECT 1 FROM figures
    WHERE figures.order_date = quoted.order_date
        AND abs(figure) = try_cast(replace(number_text, ',', '') AS DECIMAL(38, 15))
) AS supported
FROM quoted
