WITH retried AS (
    SELECT *, [
        CASE
            WHEN day LIKE '%0000%' THEN NULL
            WHEN regexp_full_match(day, '\d\d-\d\d-\d{4}') THEN try_strptime(day, '%d-%m-%Y')::DATE
            WHEN regexp_full_match(day, '\d{4}-\d\d-\d\d') THEN try_strptime(day, '%Y-%m-%d')::DATE
            WHEN regexp_full_match(day, '\d\d/\d\d/\d{4}') THEN try_strptime(day, '%d/%m/%Y')::DATE
        END FOR day IN [sent.order_date, sent.ship_date]] AS days
    FROM (SELECT * FROM history_candidates UNION ALL SELECT * FROM all_lines WHERE feed = 'daily_items')
    WHERE row_id IS NOT NULL AND row_id NOT IN (SELECT row_id FROM silver)
)
SELECT row_id, order_id, days[1] AS order_date, days[2] AS ship_date, sales, quantity, source_file_name
FROM retried
WHERE sales >= 0 AND quantity > 0 AND days[2] >= days[1]
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY feed = 'daily_items', ingestion_timestamp, line_no) = 1
