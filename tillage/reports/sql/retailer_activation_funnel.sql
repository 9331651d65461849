WITH listed AS (
    SELECT buyer_account_id AS account, min(created_at) AS listed_at
    FROM retailers WHERE buyer_account_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1
), stocked AS (
    SELECT *, (SELECT min(created_at) FROM retailer_ledger
               WHERE retailer_account_id = account AND quantity_change > 0 AND created_at >= listed_at) AS stocked_at
    FROM listed
), activated AS (
    SELECT *, (SELECT min(entry_date) FROM tickets
               WHERE retailer_account_id = account AND created_at >= stocked_at) AS activated_on
    FROM stocked
)
SELECT strftime(listed_at AT TIME ZONE 'UTC', '%Y-%m') AS listed_month, count(*) AS listed,
       count(stocked_at) AS stocked, count(activated_on) AS activated,
       avg(activated_on - (listed_at AT TIME ZONE 'UTC')::DATE) AS mean_days_to_activate
FROM activated GROUP BY 1
