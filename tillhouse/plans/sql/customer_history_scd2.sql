WITH per_load AS (
    SELECT *, [customer_name, segment] AS attributes
    FROM customer_rows
    QUALIFY row_number() OVER (PARTITION BY customer_id, ingestion_timestamp ORDER BY line_no DESC) = 1
),
changes AS (
    SELECT * FROM per_load
    QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY customer_id ORDER BY ingestion_timestamp)
)
SELECT customer_id, (row_number() OVER by_load)::INTEGER AS version, customer_name, segment,
    ingestion_timestamp AS valid_from, lead(ingestion_timestamp) OVER by_load AS valid_to,
    lead(ingestion_timestamp) OVER by_load IS NULL AS is_current
FROM changes
WINDOW by_load AS (PARTITION BY customer_id ORDER BY ingestion_timestamp)
