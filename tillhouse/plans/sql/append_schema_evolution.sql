WITH names AS (
    SELECT column_name, min(source_file_name) AS first_file
    FROM (SELECT source_file_name, unnest(header) AS column_name FROM csv_headers)
    WHERE column_name IS NOT NULL
    GROUP BY ALL
)
SELECT column_name, first_file, count(line_no) AS table_rows,
    count(cells[list_position(header, column_name)]) AS filled_rows,
    coalesce(sum(length(cells[list_position(header, column_name)])), 0)::BIGINT AS char_count
FROM names LEFT JOIN csv_records ON intact
GROUP BY column_name, first_file
