SELECT region, date, count(*) AS open_lines, sum(quantity)::BIGINT AS open_units,
    round(sum(sales), 2)::DOUBLE AS open_value
FROM (SELECT region, quantity, sales, unnest(range(order_date, ship_date, INTERVAL 1 DAY))::DATE AS date FROM silver)
GROUP BY ALL
