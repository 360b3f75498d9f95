SELECT min(row_id) AS first_row_id, max(row_id) AS last_row_id, order_id, product_id, order_date, quantity, sales,
    count(*) AS copies, round(sum(sales) - sales, 2)::DOUBLE AS excess_revenue
FROM silver
WHERE order_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY order_id, product_id, order_date, quantity, sales
HAVING count(*) > 1
