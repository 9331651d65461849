SELECT farmer_mobile, retailer_account_id, min(created_at) AS visit_start, max(created_at) AS visit_end,
       count(*) AS entries, sum(units)::BIGINT AS quantity
FROM (
    SELECT *, count(*) FILTER (pause > 1800e6)
        OVER (PARTITION BY farmer, retailer_account_id ORDER BY created_at) AS visit
    FROM (
        SELECT *, epoch_us(created_at)
            - lag(epoch_us(created_at)) OVER (PARTITION BY farmer, retailer_account_id ORDER BY created_at) AS pause
        FROM tickets WHERE farmer IS NOT NULL AND retailer_account_id IS NOT NULL AND created_at IS NOT NULL
    )
) GROUP BY farmer_mobile, retailer_account_id, visit
