SELECT * EXCLUDE (feed, line_no, sent, rejection_reason) FROM first_silver ORDER BY row_id LIMIT 5
