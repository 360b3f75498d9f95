SELECT the_month, round(sales, 2)::DOUBLE AS monthly_revenue,
    round(lag(sales) OVER by_month, 2)::DOUBLE AS previous_month_revenue,
    round(sales - lag(sales) OVER by_month, 2)::DOUBLE AS month_change,
    round(sum(sales) OVER by_month, 2)::DOUBLE AS running_total
FROM (SELECT strftime(order_date, '%Y-%m') AS the_month, sum(sales) AS sales FROM silver GROUP BY ALL)
WINDOW by_month AS (ORDER BY the_month)
