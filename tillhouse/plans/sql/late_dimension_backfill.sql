SELECT row_id, 'customers' AS dimension, customer_id AS dimension_id, resolved_at, customer_name AS filled_name
FROM silver
JOIN (SELECT customer_id, min(ingestion_timestamp) AS resolved_at FROM customers GROUP BY ALL) USING (customer_id)
WHERE resolved_at > ingestion_timestamp
UNION ALL
SELECT row_id, 'products', product_id, resolved_at, product_name
FROM silver
JOIN (SELECT product_id, min(ingestion_timestamp) AS resolved_at FROM products GROUP BY ALL) USING (product_id)
WHERE resolved_at > ingestion_timestamp
