FROM (
    SELECT 'bronze_order_items' AS table_name, COLUMNS(*)::VARCHAR,
        row_number() OVER (ORDER BY t.ingestion_timestamp, t.line_no)::INTEGER AS position
    FROM order_items t QUALIFY position <= 5
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, position))))
UNION ALL
FROM (
    SELECT 'bronze_order_headers' AS table_name, COLUMNS(*)::VARCHAR,
        row_number() OVER (ORDER BY t.ingestion_timestamp, t.line_no)::INTEGER AS position
    FROM order_headers t QUALIFY position <= 5
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, position))))
UNION ALL
FROM (
    SELECT 'bronze_customers' AS table_name, COLUMNS(*)::VARCHAR,
        row_number() OVER (ORDER BY t.ingestion_timestamp, t.line_no)::INTEGER AS position
    FROM customers t QUALIFY position <= 5
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, position))))
UNION ALL
FROM (
    SELECT 'bronze_products' AS table_name, COLUMNS(*)::VARCHAR,
        row_number() OVER (ORDER BY t.ingestion_timestamp, t.line_no)::INTEGER AS position
    FROM products t QUALIFY position <= 5
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, position))))
UNION ALL
FROM (
    SELECT 'bronze_locations' AS table_name, COLUMNS(*)::VARCHAR,
        row_number() OVER (ORDER BY t.ingestion_timestamp, t.line_no)::INTEGER AS position
    FROM locations t QUALIFY position <= 5
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, position))))
UNION ALL
FROM (
    SELECT 'bronze_categories' AS table_name, COLUMNS(*)::VARCHAR,
        row_number() OVER (ORDER BY t.category NULLS FIRST, t.sub_category NULLS FIRST)::INTEGER AS position
    FROM categories t QUALIFY position <= 5
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, position))))
UNION ALL
FROM (
    SELECT 'bronze_regions' AS table_name, COLUMNS(*)::VARCHAR,
        row_number() OVER (ORDER BY t.region NULLS FIRST, t.market NULLS FIRST)::INTEGER AS position
    FROM regions t QUALIFY position <= 5
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, position))))
UNION ALL
FROM (
    SELECT 'bronze_ship_modes' AS table_name, COLUMNS(*)::VARCHAR,
        row_number() OVER (ORDER BY t.ship_mode_id NULLS FIRST, t.ship_mode NULLS FIRST)::INTEGER AS position
    FROM ship_modes t QUALIFY position <= 5
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, position))))
