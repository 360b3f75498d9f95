SELECT (row_number() OVER (ORDER BY revenue DESC, product_name NULLS FIRST))::INTEGER AS position, *
FROM (SELECT product_name, round(sum(sales), 2)::DOUBLE AS revenue FROM silver GROUP BY ALL)
QUALIFY position <= 5
