-- Without the two run times.
SELECT id, ticket_number, trim(farmer_name, ' ') AS farmer_name, farmer_mobile, retailer_account_id, product_id,
       manufacturer_id, units AS quantity, inventory_ledger_id, notification_status, notification_sent_at,
       created_at, 'postgres' AS _source, year_month, state, district, sub_district, sales_region, zone, mdt_hq,
       status, erp_code,
       (sum(units) OVER by_state)::BIGINT AS state_total_quantity,
       count(*) OVER by_state AS state_total_entries,
       ((200 * state_total_quantity + state_total_entries) // (2 * state_total_entries)) / 100 AS state_rate
FROM facts WINDOW by_state AS (PARTITION BY state)
