SELECT from_account, to_account, count(*) AS switches, count(DISTINCT farmer) AS farmers,
       avg(pause) AS mean_days_between
FROM (
    SELECT farmer, lag(retailer_account_id) OVER history AS from_account, retailer_account_id AS to_account,
           entry_date - lag(entry_date) OVER history AS pause
    FROM tickets WHERE farmer IS NOT NULL AND retailer_account_id IS NOT NULL AND created_at IS NOT NULL
    WINDOW history AS (PARTITION BY farmer ORDER BY created_at, id, retailer_account_id)
) WHERE from_account <> to_account GROUP BY 1, 2
