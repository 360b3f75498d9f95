SELECT row_id, order_id, sales, s.region, s.market, r.market AS region_market
FROM silver s LEFT JOIN region_list r ON s.region = r.region
