SELECT * EXCLUDE (delays), delays[(timed + 1) // 2] / 1e6 AS median_seconds,
       delays[(95 * timed + 99) // 100] / 1e6 AS p95_seconds
FROM (
    SELECT entry_date, count(*) AS entries, count(*) FILTER (status = 'sent') AS sent,
           count(*) FILTER (status = 'failed') AS failed, count(*) FILTER (status = 'pending') AS pending,
           entries - sent - failed - pending AS other, count(*) FILTER (status = 'sent' AND delay >= 0) AS timed,
           list(delay ORDER BY delay) FILTER (status = 'sent' AND delay >= 0) AS delays
    FROM (
        SELECT *, lower(notification_status) AS status, epoch_us(notification_sent_at) - epoch_us(created_at) AS delay
        FROM entry_rows
    ) GROUP BY 1
)
