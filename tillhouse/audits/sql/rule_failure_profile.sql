WITH failures AS (
    SELECT feed AS table_name, concat_ws(',',
        if(row_id IS NULL, 'key_null', NULL),
        if(sales IS NULL, 'sales_null', NULL),
        if(quantity IS NULL, 'quantity_null', NULL),
        if(sales < 0, 'sales_negative', NULL),
        if(quantity <= 0, 'quantity_not_positive', NULL),
        CASE WHEN sent.order_date IS NULL THEN 'order_date_null' WHEN order_date IS NULL THEN 'order_date_bad' END,
        CASE WHEN sent.ship_date IS NULL THEN 'ship_date_null' WHEN ship_date IS NULL THEN 'ship_date_bad' END,
        if(ship_date < order_date, 'ship_before_order', NULL)) AS broken
    FROM parsed
)
SELECT table_name, if(broken = '', 'none', broken) AS failed_rules, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS share
FROM failures
GROUP BY table_name, broken
