WITH measures AS (
    SELECT customer_id, ((SELECT max(order_date) FROM silver) - max(order_date))::INTEGER AS recency_days,
        count(DISTINCT order_id) AS orders, round(sum(sales), 2)::DOUBLE AS revenue
    FROM silver
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INTEGER AS monetary_score
FROM measures
