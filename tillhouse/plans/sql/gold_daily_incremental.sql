WITH touched AS (
    SELECT ingestion_timestamp, order_date, count(*) AS added_lines FROM silver WHERE feed = 'daily_items' GROUP BY ALL
)
SELECT t.ingestion_timestamp, t.order_date AS date, if(count(*) = added_lines, 'insert', 'update') AS action,
    added_lines, round(sum(sales), 2)::DOUBLE AS revenue
FROM touched t JOIN silver s ON s.order_date = t.order_date
WHERE s.feed = 'order_items' OR s.ingestion_timestamp <= t.ingestion_timestamp
GROUP BY t.ingestion_timestamp, t.order_date, added_lines
