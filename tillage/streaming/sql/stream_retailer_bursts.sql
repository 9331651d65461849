SELECT retailer_account_id, to_timestamp(quarter_hour * 900) AS window_start,
       to_timestamp(quarter_hour * 900 + 3600) AS window_end, count(*) AS entries, sum(units)::BIGINT AS quantity
FROM (
    SELECT *, floor(epoch_us(created_at) / 900e6) - unnest(range(4)) AS quarter_hour
    FROM tickets WHERE retailer_account_id IS NOT NULL AND created_at IS NOT NULL
) GROUP BY retailer_account_id, quarter_hour HAVING count(*) >= 10
