WITH totals AS (
    SELECT retailer_account_id AS account, [retailer_account_id, state, zone, sales_region, district] AS place,
           count(*) AS total_entries
    FROM facts GROUP BY ALL
), board AS (
    SELECT DISTINCT place, total_entries, (rank() OVER (ORDER BY total_entries DESC))::INTEGER AS rank_overall
    FROM totals LEFT JOIN retailers ON buyer_account_id = account
)
SELECT id AS entry_id, retailer_account_id AS retailer_id, entry_date, units AS quantity, state, zone,
       ((200 * sum(units) OVER by_state + count(*) OVER by_state) // (2 * count(*) OVER by_state)) / 100 AS state_rate,
       (entry_date - min(entry_date) OVER () + 1)::INTEGER AS campaign_day, total_entries, rank_overall
FROM facts JOIN board ON place IS NOT DISTINCT FROM [retailer_account_id, state, zone, sales_region, district]
WINDOW by_state AS (PARTITION BY state)
