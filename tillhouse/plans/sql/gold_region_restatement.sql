SELECT region, strftime(order_date, '%Y-%m') AS the_month,
    round(sum(if(at_start, sales, 0)), 2)::DOUBLE AS revenue_before,
    round(sum(if(at_start AND corrected, sales, 0)), 2)::DOUBLE AS retracted,
    round(sum(if(NOT at_start AND corrected, sales, 0)), 2)::DOUBLE AS added,
    round(sum(if(NOT at_start, sales, 0)), 2)::DOUBLE AS revenue_after
FROM (
    SELECT *, true AS at_start, row_id IN (SELECT row_id FROM valid_daily) AS corrected FROM first_silver
    UNION ALL
    SELECT *, false, feed = 'daily_items' FROM corrected_silver
)
GROUP BY ALL
