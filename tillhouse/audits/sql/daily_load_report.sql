WITH loads AS (
    SELECT ingestion_timestamp, min(source_file_name) AS source_file_name,
        count(*) - count(rejection_reason) AS incoming_valid, count(rejection_reason) AS incoming_invalid
    FROM all_lines
    WHERE feed = 'daily_items'
    GROUP BY ALL
),
sized AS (
    SELECT *,
        (SELECT count(*) FROM silver s
         WHERE feed = 'order_items' OR s.ingestion_timestamp < l.ingestion_timestamp) AS silver_before,
        (SELECT count(*) FROM silver s
         WHERE feed = 'order_items' OR s.ingestion_timestamp <= l.ingestion_timestamp) AS silver_after
    FROM loads l
)
SELECT *, silver_after - silver_before AS inserted FROM sized
