SELECT table_name, source_file_name, count(*) AS row_count, count(DISTINCT row_id) AS distinct_keys,
    sum(sales)::DOUBLE AS sales_total
FROM (
    SELECT 'silver_orders' AS table_name, * FROM silver
    UNION ALL
    SELECT 'silver_rejected_orders', * FROM rejects
)
GROUP BY ALL
