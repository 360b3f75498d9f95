SELECT region, product_name, round(sum(sales), 2)::DOUBLE AS revenue
FROM silver
GROUP BY region, product_name
QUALIFY row_number() OVER (PARTITION BY region ORDER BY sum(sales) DESC, product_name NULLS FIRST) = 1
