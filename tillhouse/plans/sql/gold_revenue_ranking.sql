SELECT gold_table, group_key, revenue,
    row_number() OVER (PARTITION BY gold_table ORDER BY revenue DESC, group_key NULLS FIRST) AS position
FROM gold
