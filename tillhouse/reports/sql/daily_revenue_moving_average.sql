WITH calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS date FROM silver
),
series AS (
    SELECT c.category, date, coalesce(sum(sales), 0) AS sales
    FROM (SELECT DISTINCT category FROM silver) c
    CROSS JOIN calendar
    LEFT JOIN silver s ON s.category IS NOT DISTINCT FROM c.category AND s.order_date = date
    GROUP BY ALL
)
SELECT category, date, round(sales, 2)::DOUBLE AS revenue,
    avg(sales) OVER (PARTITION BY category ORDER BY date ROWS 6 PRECEDING) AS average_7,
    avg(sales) OVER (PARTITION BY category ORDER BY date ROWS 27 PRECEDING) AS average_28
FROM series
