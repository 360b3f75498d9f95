SELECT DISTINCT d.ingestion_timestamp, d.line_no, d.row_id, s.source_file_name AS silver_file,
    concat_ws(',',
        if(d.order_id IS DISTINCT FROM s.order_id, 'order_id', NULL),
        if(d.sent.order_date IS DISTINCT FROM s.sent.order_date, 'order_date', NULL),
        if(d.sent.ship_date IS DISTINCT FROM s.sent.ship_date, 'ship_date', NULL),
        if(d.customer_id IS DISTINCT FROM s.customer_id, 'customer_id', NULL),
        if(d.product_id IS DISTINCT FROM s.product_id, 'product_id', NULL),
        if(d.location_id IS DISTINCT FROM s.location_id, 'location_id', NULL),
        if(d.sent.ship_mode IS DISTINCT FROM s.sent.ship_mode, 'ship_mode', NULL),
        if(d.order_priority IS DISTINCT FROM s.order_priority, 'order_priority', NULL),
        if(d.sales IS DISTINCT FROM s.sales, 'sales', NULL),
        if(d.quantity IS DISTINCT FROM s.quantity, 'quantity', NULL),
        if(d.discount IS DISTINCT FROM s.discount, 'discount', NULL),
        if(d.profit IS DISTINCT FROM s.profit, 'profit', NULL),
        if(d.shipping_cost IS DISTINCT FROM s.shipping_cost, 'shipping_cost', NULL)) AS changed_columns,
    (d.sales - s.sales)::DECIMAL(18, 5) AS sales_difference
FROM valid_daily d JOIN silver s ON d.row_id = s.row_id
WHERE d.sent IS DISTINCT FROM s.sent
