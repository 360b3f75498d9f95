SELECT
    CASE grouping(market, region, country)
        WHEN 0 THEN 'country' WHEN 1 THEN 'region' WHEN 3 THEN 'market' ELSE 'total'
    END AS level,
    market, region, country, count(*) AS line_count, count(DISTINCT order_id) AS orders,
    count(DISTINCT customer_id) AS customers, round(sum(sales), 2)::DOUBLE AS revenue
FROM silver
GROUP BY ROLLUP (market, region, country)
HAVING count(*) > 0
