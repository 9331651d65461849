-- Without the two run times.
SELECT id, inventory_id, retailer_account_id, product_id, manufacturer_id,
       TRY_CAST(trunc(m.quantity_change) AS INTEGER) AS quantity_change,
       TRY_CAST(trunc(m.balance_after) AS INTEGER) AS balance_after,
       ledger_type, actor_type, actor_id, reference_id, created_at, 'postgres' AS _source,
       strftime(movement_date, '%Y-%m') AS year_month,
       TRY_CAST(trunc(lag(m.balance_after) OVER timeline) AS INTEGER) AS prev_balance,
       TRY_CAST(trunc(lead(m.balance_after) OVER timeline) AS INTEGER) AS next_balance,
       CASE sign(m.quantity_change) WHEN 1 THEN 'IN' WHEN -1 THEN 'OUT' ELSE 'ADJUSTMENT' END AS movement_direction,
       (movement_date - lag(movement_date) OVER timeline)::INTEGER AS days_since_last_movement,
       TRY_CAST(trunc(sum(greatest(m.quantity_change, 0)) OVER timeline) AS INTEGER) AS running_stock_in,
       TRY_CAST(trunc(sum(greatest(-m.quantity_change, 0)) OVER timeline) AS INTEGER) AS running_stock_out,
       (row_number() OVER timeline)::INTEGER AS movement_number
FROM movements m WINDOW timeline AS (PARTITION BY retailer_account_id ORDER BY place)
