WITH attributed AS (
    SELECT s.order_date, s.sales, c.segment AS segment_then, s.segment AS segment_now
    FROM silver s
    LEFT JOIN customer_rows c ON c.customer_id = s.customer_id AND c.ingestion_timestamp::DATE <= s.order_date
    QUALIFY row_number() OVER (PARTITION BY s.row_id ORDER BY c.ingestion_timestamp DESC, c.line_no DESC) = 1
)
SELECT year(order_date)::INTEGER AS order_year, segment_then, segment_now, count(*) AS line_count,
    round(sum(sales), 2)::DOUBLE AS revenue
FROM attributed
GROUP BY ALL
