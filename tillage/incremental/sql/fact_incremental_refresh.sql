SELECT id AS entry_id, retailer_account_id AS retailer_id, entry_date,
       (entry_date - min(entry_date) OVER () + 1)::INTEGER AS campaign_day, units AS quantity, state, zone,
       ((200 * sum(units) OVER by_state + count(*) OVER by_state) // (2 * count(*) OVER by_state)) / 100 AS state_rate
FROM (
    SELECT *, trunc(quantity)::INTEGER AS units, (created_at AT TIME ZONE 'UTC')::DATE AS entry_date
    FROM changed_entries WHERE quantity > 0 AND quantity < 10000
) LEFT JOIN listings ON buyer_account_id = retailer_account_id
WINDOW by_state AS (PARTITION BY state)
