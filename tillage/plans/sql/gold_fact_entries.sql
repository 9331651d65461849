SELECT id AS entry_id, ticket_number, farmer_mobile, retailer_account_id AS retailer_id, entry_date,
       hour(created_at AT TIME ZONE 'UTC')::INTEGER AS entry_hour, year_month,
       (entry_date - min(entry_date) OVER () + 1)::INTEGER AS campaign_day, units AS quantity,
       ((200 * sum(units) OVER by_state + count(*) OVER by_state) // (2 * count(*) OVER by_state)) / 100 AS state_rate,
       state, district, zone, sales_region, inventory_ledger_id
FROM facts WINDOW by_state AS (PARTITION BY state)
