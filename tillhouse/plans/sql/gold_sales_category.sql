SELECT category, round(sum(sales), 2)::DOUBLE AS revenue FROM silver GROUP BY ALL
