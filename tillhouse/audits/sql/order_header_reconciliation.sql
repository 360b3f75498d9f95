WITH headers AS (
    SELECT order_id, [customer_id, location_id, order_date] AS stated
    FROM order_headers
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingestion_timestamp DESC, line_no DESC) = 1
)
SELECT order_id, count(row_id) AS line_count,
    count(row_id) FILTER (
        stated IS NOT NULL AND stated IS DISTINCT FROM [customer_id, location_id, sent.order_date]
    ) AS disagreeing_lines,
    round(coalesce(sum(sales), 0), 2)::DOUBLE AS revenue,
    CASE
        WHEN count(stated) = 0 THEN 'no_header'
        WHEN line_count = 0 THEN 'no_lines'
        WHEN disagreeing_lines > 0 THEN 'mismatch'
        ELSE 'ok'
    END AS status
FROM silver FULL JOIN headers USING (order_id)
WHERE order_id IS NOT NULL
GROUP BY order_id
