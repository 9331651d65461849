SELECT DISTINCT * EXCLUDE (notification_status, notification_sent_at)
FROM draw_entries WHERE quantity > 0 AND quantity < 10000
