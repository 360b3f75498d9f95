SELECT list_name, first_value, second_value, count(*) AS line_count, round(sum(sales), 2)::DOUBLE AS revenue
FROM (
    SELECT 'categories' AS list_name, s.category AS first_value, s.sub_category AS second_value, sales
    FROM silver s ANTI JOIN categories c ON s.category = trim(c.category, ' ') AND s.sub_category = c.sub_category
    UNION ALL
    SELECT 'regions', region, market, sales FROM silver ANTI JOIN region_list USING (region, market)
    UNION ALL
    SELECT 'ship_modes', s.ship_mode, NULL, sales
    FROM silver s ANTI JOIN ship_modes m ON s.ship_mode = trim(m.ship_mode, ' ')
)
GROUP BY ALL
