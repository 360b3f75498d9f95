SELECT c.row_id, c.order_id, c.order_date, c.ship_date, c.customer_id, c.product_id, c.location_id, c.sales,
    c.quantity, c.ingestion_timestamp, c.source_file_name,
    CASE
        WHEN f.row_id IS NULL THEN 'inserted'
        WHEN c.feed = 'order_items' THEN 'kept'
        WHEN c.sent IS DISTINCT FROM f.sent THEN 'updated'
        ELSE 'resent'
    END AS action
FROM corrected_silver c LEFT JOIN first_silver f ON c.row_id = f.row_id
