WITH RECURSIVE links AS (
    SELECT DISTINCT a.product_id AS a, b.product_id AS b
    FROM product_rows a JOIN product_rows b ON a.product_name = b.product_name AND a.product_name <> ''
),
reached(product_id, other) AS (
    SELECT DISTINCT product_id, product_id FROM product_rows
    UNION
    SELECT product_id, b FROM reached JOIN links ON a = other
),
members AS (
    SELECT product_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
),
names AS (
    SELECT group_id, count(DISTINCT nullif(product_name, '')) AS group_names
    FROM members JOIN product_rows USING (product_id)
    GROUP BY ALL
)
SELECT product_id, group_id, group_size, group_names FROM members JOIN names USING (group_id)
