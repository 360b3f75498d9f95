WITH touched AS (
    SELECT ingestion_timestamp, customer_name AS customer, count(*) AS added_lines
    FROM silver
    WHERE feed = 'daily_items'
    GROUP BY ALL
)
SELECT t.*, round(sum(sales), 2)::DOUBLE AS revenue, count(DISTINCT order_id) AS orders
FROM touched t JOIN silver s ON s.customer_name IS NOT DISTINCT FROM t.customer
WHERE s.feed = 'order_items' OR s.ingestion_timestamp <= t.ingestion_timestamp
GROUP BY ALL
