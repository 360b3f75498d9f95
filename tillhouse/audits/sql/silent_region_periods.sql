WITH days AS (
    SELECT region, order_date, count(*) AS lines, (SELECT max(order_date) + 1 FROM silver) AS after_the_end
    FROM silver
    GROUP BY region, order_date
)
SELECT region, order_date + 1 AS first_day,
    coalesce(lead(order_date) OVER (own ORDER BY order_date), after_the_end) - 1 AS last_day,
    (last_day - order_date)::INTEGER AS silent_days,
    silent_days * (sum(lines) OVER own / (after_the_end - min(order_date) OVER own)) AS expected_lines
FROM days
WINDOW own AS (PARTITION BY region)
QUALIFY expected_lines >= 20
