WITH known AS (
    SELECT 'customers' AS dimension, customer_id AS dimension_id FROM customers
    UNION SELECT 'products', product_id FROM products
    UNION SELECT 'locations', location_id FROM locations
),
uses AS (
    SELECT order_date, sales, unnest(['customers', 'products', 'locations']) AS dimension,
        unnest([customer_id, product_id, location_id]) AS dimension_id
    FROM silver
),
orphans AS (
    SELECT dimension, dimension_id, count(*) AS line_count, min(order_date) AS first_order_date,
        max(order_date) AS last_order_date, round(sum(sales), 2)::DOUBLE AS revenue
    FROM uses ANTI JOIN known USING (dimension, dimension_id)
    GROUP BY ALL
)
SELECT *, (
    SELECT min(k.dimension_id) FROM known k
    WHERE k.dimension = o.dimension AND lower(trim(k.dimension_id, ' ')) = lower(trim(o.dimension_id, ' '))
) AS suggested_id
FROM orphans o
