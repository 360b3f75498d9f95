WITH RECURSIVE everything AS (
    SELECT count(DISTINCT order_id) AS total FROM baskets
),
grown(product_set, last_product, set_size, order_ids) AS (
    SELECT product_id, product_id, 1, list(order_id) FROM baskets GROUP BY product_id
    UNION ALL
    SELECT product_set || ',' || product_id, product_id, set_size + 1, list(order_id)
    FROM (SELECT * EXCLUDE (order_ids), unnest(order_ids) AS order_id FROM grown) JOIN baskets USING (order_id)
    WHERE product_id > last_product
    GROUP BY product_set, product_id, set_size
    HAVING count(*) >= 5 AND count(*) * 5000 >= (SELECT total FROM everything)
)
SELECT product_set, set_size, len(order_ids) AS orders, len(order_ids) / (SELECT total FROM everything) AS support
FROM grown
WHERE set_size >= 2
