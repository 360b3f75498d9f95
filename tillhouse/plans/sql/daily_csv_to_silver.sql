WITH dated AS (
    SELECT * REPLACE (
        try_strptime(order_date, '%d-%m-%Y')::DATE AS order_date,
        try_strptime(ship_date, '%d-%m-%Y')::DATE AS ship_date)
    FROM csv_rows r
    WHERE regexp_full_match(r.order_date, '\d\d-\d\d-\d{4}') AND r.order_date NOT LIKE '%0000'
        AND regexp_full_match(r.ship_date, '\d\d-\d\d-\d{4}')
)
SELECT row_id, order_id, order_date, ship_date, customer_id, product_id, location_id, sales, quantity,
    shipping_cost, source_file_name, customer_name, product_name, region
FROM dated
LEFT JOIN current_customers USING (customer_id)
LEFT JOIN current_products USING (product_id)
LEFT JOIN current_locations USING (location_id)
WHERE row_id IS NOT NULL AND sales >= 0 AND quantity > 0 AND ship_date >= order_date
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY source_file_name, line_no) = 1
