SELECT * EXCLUDE (feed, line_no, sent) FROM rejects WHERE feed = 'order_items'
