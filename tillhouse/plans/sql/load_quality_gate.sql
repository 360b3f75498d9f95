WITH loads AS (
    SELECT ingestion_timestamp, min(source_file_name) AS source_file_name, count(*) AS total_rows,
        count(rejection_reason) AS invalid_rows, if(invalid_rows * 10 > total_rows, 'held', 'merged') AS status
    FROM all_lines
    WHERE feed = 'daily_items'
    GROUP BY ingestion_timestamp
),
new_keys AS (
    SELECT row_id, min(ingestion_timestamp) AS first_load
    FROM valid_daily JOIN loads USING (ingestion_timestamp)
    WHERE status = 'merged' AND row_id NOT IN (SELECT row_id FROM first_silver)
    GROUP BY row_id
)
SELECT *, (SELECT count(*) FROM new_keys WHERE first_load = ingestion_timestamp) AS inserted FROM loads
