WITH ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY feed, row_id ORDER BY ingestion_timestamp DESC, line_no DESC) = 1 AS newest,
        row_number() OVER (
            PARTITION BY feed, row_id, rejection_reason ORDER BY ingestion_timestamp, line_no) = 1 AS oldest,
        row_id IN (SELECT row_id FROM first_silver) AS in_history
    FROM all_lines
)
SELECT feed AS table_name, source_file_name,
    CASE
        WHEN feed = 'order_items' AND row_id IS NOT NULL AND NOT newest THEN 'superseded'
        WHEN rejection_reason IS NOT NULL THEN 'invalid'
        WHEN feed = 'order_items' OR (oldest AND NOT in_history) THEN 'silver'
        ELSE 'resent'
    END AS outcome,
    count(*) AS row_count, coalesce(sum(sales), 0)::DOUBLE AS sales_total
FROM ranked
GROUP BY ALL
