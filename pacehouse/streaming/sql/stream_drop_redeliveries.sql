SELECT DISTINCT * FROM activity_feed
