WITH file_columns AS (
    SELECT source_file_name, generate_subscripts(header, 1)::INTEGER AS position, unnest(header) AS column_name
    FROM csv_headers
),
file_cells AS (
    SELECT c.*, cells[position] AS cell
    FROM file_columns c LEFT JOIN csv_records r ON r.source_file_name = c.source_file_name AND intact
)
SELECT source_file_name, position, column_name, count(cell) AS filled_cells,
    CASE
        WHEN bool_and(regexp_full_match(cell, '-?\d+')) AND count(try_cast(cell AS INTEGER)) = count(cell) THEN 'int'
        WHEN bool_and(regexp_full_match(cell, '-?\d+')) AND count(try_cast(cell AS BIGINT)) = count(cell) THEN 'bigint'
        WHEN bool_and(regexp_full_match(cell, '-?\d+(\.\d+)?')) THEN 'double'
        ELSE 'string'
    END AS inferred_type
FROM file_cells
GROUP BY ALL
