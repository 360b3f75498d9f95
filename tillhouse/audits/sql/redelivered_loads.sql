WITH landed AS (
    SELECT 'order_items' AS feed, * FROM order_items
    UNION ALL BY NAME
    SELECT 'daily_items' AS feed, * FROM daily_items
    UNION ALL BY NAME
    SELECT 'order_headers' AS feed, * FROM order_headers
    UNION ALL BY NAME
    SELECT 'customers' AS feed, * FROM customers
    UNION ALL BY NAME
    SELECT 'products' AS feed, * FROM products
    UNION ALL BY NAME
    SELECT 'locations' AS feed, * FROM locations
),
loads AS (
    SELECT feed, ingestion_timestamp, min(source_file_name) AS source_file_name, count(DISTINCT line_no) AS records,
        count(*) - records AS doubled_rows, list_sort(list(DISTINCT record)) AS content
    FROM (SELECT *, struct_pack(*COLUMNS(* EXCLUDE (ingestion_timestamp, source_file_name))) AS record FROM landed)
    GROUP BY feed, ingestion_timestamp
)
SELECT * EXCLUDE content,
    nullif(min(ingestion_timestamp) OVER (PARTITION BY feed, content), ingestion_timestamp) AS repeats_load
FROM loads
