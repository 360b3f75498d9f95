WITH per_load AS (
    SELECT *, [category, sub_category, product_name] AS attributes
    FROM product_rows
    QUALIFY row_number() OVER (PARTITION BY product_id, ingestion_timestamp ORDER BY line_no DESC) = 1
),
writes AS (
    SELECT product_id, ingestion_timestamp
    FROM per_load
    QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY product_id ORDER BY ingestion_timestamp)
)
SELECT product_id, category, sub_category, product_name, min(ingestion_timestamp) AS first_loaded,
    max(ingestion_timestamp) AS last_changed, count(*) - 1 AS updates
FROM writes JOIN current_products USING (product_id)
GROUP BY ALL
