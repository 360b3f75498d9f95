SELECT * EXCLUDE (feed, sent) FROM rejects WHERE feed = 'daily_items'
