WITH headers AS (
    SELECT source_file_name, string_split(replace(header_text, '"', ''), ',') AS found,
        ['row_id', 'order_id', 'order_date', 'ship_date', 'customer_id', 'product_id', 'location_id', 'ship_mode',
         'order_priority', 'sales', 'quantity', 'discount', 'profit', 'shipping_cost'] AS declared,
        (SELECT count(*) FROM csv_records r WHERE r.source_file_name = h.source_file_name) AS data_lines
    FROM csv_headers h
)
SELECT source_file_name, column_name, list_position(declared, column_name) AS declared_position,
    list_position(found, column_name) AS file_position,
    CASE
        WHEN file_position IS NULL THEN 'missing'
        WHEN declared_position IS NULL THEN 'added'
        WHEN file_position <> declared_position THEN 'moved'
        ELSE 'same'
    END AS status,
    if(status = 'same', 0, data_lines) AS affected_lines
FROM (SELECT *, unnest(list_distinct(declared || found)) AS column_name FROM headers)
