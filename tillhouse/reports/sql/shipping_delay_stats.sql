WITH delays AS (
    SELECT ship_mode, region, list_sort(list((ship_date - order_date)::INTEGER)) AS days FROM silver GROUP BY ALL
)
SELECT ship_mode, region, len(days) AS line_count, list_avg(days) AS mean_days,
    days[(len(days) * 50 + 99) // 100] AS median_days, days[(len(days) * 95 + 99) // 100] AS p95_days,
    days[-1] AS max_days
FROM delays
