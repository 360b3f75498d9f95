-- The layers, as definitions that every job's specification can build on.
WITH customer_rows AS (
    SELECT * REPLACE (
        array_to_string([upper(w[1]) || w[2:] FOR w IN string_split(lower(trim(segment, ' ')), ' ')], ' ') AS segment)
    FROM customers
    WHERE customer_id IS NOT NULL
),
product_rows AS (
    SELECT * REPLACE (trim(category, ' ') AS category, trim(product_name, ' ') AS product_name)
    FROM products
    WHERE product_id IS NOT NULL
),
current_customers AS (
    SELECT customer_id, customer_name, segment
    FROM customer_rows
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ingestion_timestamp DESC, line_no DESC) = 1
),
current_products AS (
    SELECT product_id, category, sub_category, product_name
    FROM product_rows
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY ingestion_timestamp DESC, line_no DESC) = 1
),
current_locations AS (
    SELECT location_id, city, state, country, market,
        array_to_string([upper(w[1]) || w[2:] FOR w IN string_split(lower(trim(region, ' ')), ' ')], ' ') AS region
    FROM locations
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY ingestion_timestamp DESC, line_no DESC) = 1
),
region_list AS (
    SELECT market,
        array_to_string([upper(w[1]) || w[2:] FOR w IN string_split(lower(trim(region, ' ')), ' ')], ' ') AS region
    FROM regions
),
delivered AS (
    SELECT 'order_items' AS feed, * FROM order_items
    UNION ALL
    SELECT 'daily_items', * FROM daily_items
),
parsed AS (
    SELECT d.* REPLACE (
        CASE WHEN regexp_full_match(d.order_date, '\d\d-\d\d-\d{4}') AND d.order_date NOT LIKE '%0000'
            THEN try_strptime(d.order_date, '%d-%m-%Y')::DATE END AS order_date,
        CASE WHEN regexp_full_match(d.ship_date, '\d\d-\d\d-\d{4}') AND d.ship_date NOT LIKE '%0000'
            THEN try_strptime(d.ship_date, '%d-%m-%Y')::DATE END AS ship_date,
        trim(d.ship_mode, ' ') AS ship_mode),
        struct_pack(d.order_id, d.order_date, d.ship_date, d.customer_id, d.product_id, d.location_id, d.ship_mode,
            d.order_priority, d.sales, d.quantity, d.discount, d.profit, d.shipping_cost) AS sent
    FROM delivered d
),
-- Every delivered order line, cleaned, enriched and tagged. "sent" holds its values as they came.
all_lines AS (
    SELECT *,
        CASE
            WHEN row_id IS NULL THEN 'row_id is null'
            WHEN sales IS NULL THEN 'sales is null'
            WHEN quantity IS NULL THEN 'quantity is null'
            WHEN sales < 0 THEN 'sales < 0'
            WHEN quantity <= 0 THEN 'quantity <= 0'
            WHEN ship_date < order_date THEN 'ship_date < order_date'
            WHEN order_date IS NULL OR ship_date IS NULL THEN 'unknown'
        END AS rejection_reason
    FROM parsed
    LEFT JOIN current_customers USING (customer_id)
    LEFT JOIN current_products USING (product_id)
    LEFT JOIN current_locations USING (location_id)
),
history_candidates AS (
    SELECT * FROM all_lines
    WHERE feed = 'order_items'
    QUALIFY row_id IS NULL
        OR row_number() OVER (PARTITION BY row_id ORDER BY ingestion_timestamp DESC, line_no DESC) = 1
),
first_silver AS (
    SELECT * FROM history_candidates WHERE rejection_reason IS NULL
),
valid_daily AS (
    SELECT * FROM all_lines WHERE feed = 'daily_items' AND rejection_reason IS NULL
),
silver AS (
    SELECT * FROM first_silver
    UNION ALL
    SELECT * FROM valid_daily
    WHERE row_id NOT IN (SELECT row_id FROM first_silver)
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY ingestion_timestamp, line_no) = 1
),
corrected_silver AS (
    SELECT * FROM first_silver WHERE row_id NOT IN (SELECT row_id FROM valid_daily)
    UNION ALL
    SELECT * FROM valid_daily
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY ingestion_timestamp DESC, line_no DESC) = 1
),
rejects AS (
    SELECT * FROM history_candidates WHERE rejection_reason IS NOT NULL
    UNION ALL
    SELECT * FROM all_lines
    WHERE feed = 'daily_items' AND rejection_reason IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_file_name, line_no ORDER BY ingestion_timestamp) = 1
),
gold AS (
    SELECT 'gold_sales_daily' AS gold_table, order_date::VARCHAR AS group_key,
        round(sum(sales), 2)::DOUBLE AS revenue, NULL::BIGINT AS orders
    FROM silver GROUP BY order_date
    UNION ALL
    SELECT 'gold_sales_region', region, round(sum(sales), 2), NULL FROM silver GROUP BY region
    UNION ALL
    SELECT 'gold_sales_category', category, round(sum(sales), 2), NULL FROM silver GROUP BY category
    UNION ALL
    SELECT 'gold_customer_metrics', customer_name, round(sum(sales), 2), count(DISTINCT order_id)
    FROM silver GROUP BY customer_name
),
baskets AS (
    SELECT DISTINCT order_id, product_id FROM silver WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
csv_split AS (
    SELECT *,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
            nullif(if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell), '')
            FOR cell IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS cells
    FROM csv_lines
),
csv_headers AS (
    SELECT source_file_name, line_text AS header_text, cells AS header
    FROM csv_split
    QUALIFY row_number() OVER (PARTITION BY source_file_name ORDER BY line_no) = 1
),
csv_records AS (
    SELECT *, coalesce(len(cells) = len(header), false) AS intact
    FROM csv_split JOIN csv_headers USING (source_file_name)
    WHERE line_text NOT IN ('', header_text)
),
csv_named AS (
    SELECT source_file_name, line_no, intact,
        row_id: cells[list_position(header, 'row_id')],
        order_id: cells[list_position(header, 'order_id')],
        order_date: cells[list_position(header, 'order_date')],
        ship_date: cells[list_position(header, 'ship_date')],
        customer_id: cells[list_position(header, 'customer_id')],
        product_id: cells[list_position(header, 'product_id')],
        location_id: cells[list_position(header, 'location_id')],
        ship_mode: cells[list_position(header, 'ship_mode')],
        order_priority: cells[list_position(header, 'order_priority')],
        sales: cells[list_position(header, 'sales')],
        quantity: cells[list_position(header, 'quantity')],
        discount: cells[list_position(header, 'discount')],
        profit: cells[list_position(header, 'profit')],
        shipping_cost: cells[list_position(header, 'shipping_cost')]
    FROM csv_records
),
-- The well-formed CSV lines, typed.
csv_rows AS (
    SELECT * EXCLUDE (intact) REPLACE (
        try_cast(row_id AS BIGINT) AS row_id,
        try_cast(sales AS DECIMAL(18, 5)) AS sales,
        try_cast(quantity AS INTEGER) AS quantity,
        try_cast(discount AS DECIMAL(18, 5)) AS discount,
        try_cast(profit AS DECIMAL(18, 5)) AS profit,
        try_cast(shipping_cost AS DECIMAL(18, 5)) AS shipping_cost)
    FROM csv_named n
    WHERE intact
        AND (n.row_id IS NULL OR regexp_full_match(n.row_id, '-?\d+') AND try_cast(n.row_id AS BIGINT) IS NOT NULL)
        AND (n.quantity IS NULL
            OR regexp_full_match(n.quantity, '-?\d+') AND try_cast(n.quantity AS INTEGER) IS NOT NULL)
        AND list_bool_and([
            amount IS NULL OR regexp_full_match(amount, '-?0*\d{1,13}(\.\d{1,5}0*)?')
            FOR amount IN [n.sales, n.discount, n.profit, n.shipping_cost]])
)
