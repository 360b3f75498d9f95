WITH customer_orders AS (
    SELECT customer_id, order_id, min(order_date) AS order_date, count(*) AS line_count, sum(sales) AS sales
    FROM silver
    WHERE customer_id IS NOT NULL AND order_id IS NOT NULL
    GROUP BY ALL
)
SELECT customer_id, order_id, order_date, line_count, round(sales, 2)::DOUBLE AS revenue,
    row_number() OVER in_order AS order_no,
    (order_date - lag(order_date) OVER in_order)::INTEGER AS days_since_previous,
    round(sum(sales) OVER in_order, 2)::DOUBLE AS running_total
FROM customer_orders
WINDOW in_order AS (PARTITION BY customer_id ORDER BY order_date, order_id)
