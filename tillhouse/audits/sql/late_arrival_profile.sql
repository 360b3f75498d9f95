SELECT source_file_name,
    CASE
        WHEN days < 0 THEN 'early' WHEN days <= 7 THEN '0-7' WHEN days <= 31 THEN '8-31' WHEN days <= 92 THEN '32-92'
        ELSE '93+'
    END AS lag_band,
    count(*) AS line_count, count(DISTINCT order_date) AS order_dates, min(order_date) AS oldest_order_date,
    max(days)::INTEGER AS max_lag_days, round(sum(sales), 2)::DOUBLE AS revenue
FROM (SELECT *, ingestion_timestamp::DATE - order_date AS days FROM silver)
GROUP BY ALL
