SELECT column_name, key_value, count(*) AS estimated_rows, (SELECT count(*) FROM order_items) AS total_rows
FROM order_items UNPIVOT (key_value FOR column_name IN (customer_id, product_id, location_id))
GROUP BY column_name, key_value
HAVING count(*) * 100 >= (SELECT count(*) FROM order_items)
