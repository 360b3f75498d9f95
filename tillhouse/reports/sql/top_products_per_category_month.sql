WITH ranked AS (
    SELECT *, (row_number() OVER (
        PARTITION BY first_day, category ORDER BY sales DESC, product_name NULLS FIRST))::INTEGER AS position
    FROM (
        SELECT date_trunc('month', order_date) AS first_day, category, product_name, sum(sales) AS sales
        FROM silver
        GROUP BY ALL
    )
)
SELECT strftime(m.first_day, '%Y-%m') AS the_month, m.category, m.position, m.product_name,
    round(m.sales, 2)::DOUBLE AS revenue, p.position AS previous_position
FROM ranked m
LEFT JOIN ranked p ON p.first_day + INTERVAL 1 MONTH = m.first_day
    AND p.category IS NOT DISTINCT FROM m.category AND p.product_name IS NOT DISTINCT FROM m.product_name
WHERE m.position <= 3
