SELECT customer_id, customer_name AS customer, count(*) OVER (PARTITION BY customer_name) AS ids_with_name,
    count(DISTINCT order_id) AS orders, round(sum(sales), 2)::DOUBLE AS revenue,
    round(sum(sum(sales)) OVER (PARTITION BY customer_name), 2)::DOUBLE AS name_revenue
FROM silver
WHERE customer_name IS NOT NULL
GROUP BY customer_id, customer_name
QUALIFY ids_with_name > 1
