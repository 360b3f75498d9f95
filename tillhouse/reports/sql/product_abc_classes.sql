WITH ranked AS (
    SELECT *, row_number() OVER by_sales AS position, sum(sales) OVER by_sales AS running, sum(sales) OVER () AS total
    FROM (SELECT product_id, sum(sales) AS sales FROM silver WHERE product_id IS NOT NULL GROUP BY ALL)
    WINDOW by_sales AS (ORDER BY sales DESC, product_id)
)
SELECT product_id, position, round(sales, 2)::DOUBLE AS revenue, round(running, 2)::DOUBLE AS running_total,
    CASE
        WHEN (running - sales) * 100 < total * 80 THEN 'A'
        WHEN (running - sales) * 100 < total * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
