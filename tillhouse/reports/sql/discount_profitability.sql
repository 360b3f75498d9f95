SELECT category, floor(discount::DECIMAL(38, 5) * 10)::BIGINT * 10 AS discount_band, count(*) AS line_count,
    count(*) FILTER (s.profit < 0) AS loss_lines, round(sum(sales), 2)::DOUBLE AS revenue,
    round(sum(s.profit), 2)::DOUBLE AS profit,
    sum(s.profit)::DOUBLE / nullif(sum(sales) FILTER (s.profit IS NOT NULL), 0)::DOUBLE AS margin
FROM silver s
GROUP BY ALL
