-- An empty feed is one row of nulls here, which is not counted because it has no line_no.
WITH lines AS (
    SELECT * FROM (VALUES ('order_items'), ('daily_items')) feeds(feed) LEFT JOIN delivered USING (feed)
),
texts AS (
    SELECT * FROM lines UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        order_id, order_date, ship_date, customer_id, product_id, location_id, ship_mode, order_priority))
),
numbers AS (
    SELECT *
    FROM (
        SELECT feed, line_no,
            COLUMNS(['row_id', 'sales', 'quantity', 'discount', 'profit', 'shipping_cost'])::DECIMAL(38, 5)
        FROM lines
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (row_id, sales, quantity, discount, profit, shipping_cost))
)
SELECT feed AS table_name, column_name, count(line_no) AS row_count, count(line_no) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count, count(*) FILTER (cell LIKE ' %' OR cell LIKE '% ') AS padded_count,
    max(length(cell))::INTEGER AS max_length
FROM texts
GROUP BY ALL
UNION ALL BY NAME
SELECT feed AS table_name, column_name, count(line_no) AS row_count, count(line_no) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count, min(cell)::DOUBLE AS min_value, max(cell)::DOUBLE AS max_value
FROM numbers
GROUP BY ALL
