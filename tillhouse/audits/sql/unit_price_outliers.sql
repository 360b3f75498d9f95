WITH priced AS (
    SELECT *, quantity * (1 - if(discount < 1, discount, 0)::DOUBLE) AS paid_units,
        sales::DOUBLE / paid_units AS unit_price
    FROM silver
    WHERE product_id IS NOT NULL
),
usual AS (
    SELECT product_id, list_sort(list(unit_price))[(count(*) + 1) // 2] AS median_price
    FROM priced
    GROUP BY product_id
    HAVING count(*) >= 5
)
SELECT row_id, product_id, sales, unit_price, median_price, sales::DOUBLE - median_price * paid_units AS excess_sales
FROM priced JOIN usual USING (product_id)
WHERE unit_price > median_price * 10 OR unit_price * 10 < median_price
