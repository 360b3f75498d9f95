SELECT s.row_id, if(d.row_id IS NULL, 'removed', 'replaced') AS action, s.sales AS old_sales, d.sales AS new_sales,
    d.ingestion_timestamp AS new_ingestion_timestamp, d.source_file_name AS new_source_file_name
FROM silver s LEFT JOIN valid_daily d ON d.row_id = s.row_id AND d.ingestion_timestamp > s.ingestion_timestamp
WHERE s.feed = 'daily_items' AND s.ingestion_timestamp = (SELECT min(ingestion_timestamp) FROM daily_items)
QUALIFY row_number() OVER (PARTITION BY s.row_id ORDER BY d.ingestion_timestamp, d.line_no) = 1
