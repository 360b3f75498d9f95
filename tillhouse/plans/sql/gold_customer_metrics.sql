SELECT customer_name AS customer, round(sum(sales), 2)::DOUBLE AS revenue, count(DISTINCT order_id) AS orders
FROM silver
GROUP BY ALL
