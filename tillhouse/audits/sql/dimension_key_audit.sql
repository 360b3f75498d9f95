WITH members AS (
    SELECT 'customers' AS dimension, customer_id AS dimension_id, [customer_name, segment] AS attributes FROM customers
    UNION ALL
    SELECT 'products', product_id, [category, sub_category, product_name] FROM products
    UNION ALL
    SELECT 'locations', location_id, [city, state, country, market, region] FROM locations
),
uses AS (
    SELECT unnest(['customers', 'products', 'locations']) AS dimension,
        unnest([customer_id, product_id, location_id]) AS dimension_id
    FROM order_items
),
repeated AS (
    SELECT dimension, dimension_id, count(*) AS row_count, count(DISTINCT attributes) AS variants
    FROM members
    WHERE dimension_id IS NOT NULL
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT r.*, count(u.dimension) AS fact_rows, count(u.dimension) * (row_count - 1) AS extra_rows
FROM repeated r LEFT JOIN uses u ON u.dimension = r.dimension AND u.dimension_id = r.dimension_id
GROUP BY r.dimension, r.dimension_id, row_count, variants
