SELECT region, round(sum(sales), 2)::DOUBLE AS revenue
FROM silver
GROUP BY ALL
ORDER BY revenue DESC, region NULLS FIRST
LIMIT 1
