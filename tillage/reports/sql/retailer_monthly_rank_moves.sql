WITH ranks AS (
    SELECT date_trunc('month', entry_date) AS first_day, retailer_account_id, count(*) AS entries,
           (rank() OVER (PARTITION BY first_day ORDER BY entries DESC))::INTEGER AS month_rank
    FROM tickets WHERE retailer_account_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2
)
SELECT strftime(r.first_day, '%Y-%m') AS year_month, r.retailer_account_id, r.entries, r.month_rank,
       p.month_rank AS prior_rank, p.month_rank - r.month_rank AS places_gained
FROM ranks r LEFT JOIN ranks p
    ON p.retailer_account_id = r.retailer_account_id AND p.first_day + INTERVAL 1 MONTH = r.first_day
