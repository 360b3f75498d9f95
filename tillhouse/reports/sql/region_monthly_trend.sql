WITH months AS (
    SELECT region, date_trunc('month', order_date) AS first_day, sum(sales) AS sales FROM silver GROUP BY ALL
)
SELECT m.region, strftime(m.first_day, '%Y-%m') AS the_month, round(m.sales, 2)::DOUBLE AS revenue,
    round(m.sales - lag(m.sales) OVER by_month, 2)::DOUBLE AS month_change,
    round(sum(m.sales) OVER by_month, 2)::DOUBLE AS running_total,
    round(p.sales, 2)::DOUBLE AS prior_year_revenue
FROM months m
LEFT JOIN months p ON p.region IS NOT DISTINCT FROM m.region AND p.first_day + INTERVAL 1 YEAR = m.first_day
WINDOW by_month AS (PARTITION BY m.region ORDER BY m.first_day)
