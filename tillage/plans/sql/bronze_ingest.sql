-- Without the load time.
SELECT *, 'postgres' AS _source FROM (
    SELECT 'draw_entries' AS table_name, id, created_at, quantity AS amount, year_month FROM entry_rows
    UNION ALL SELECT 'retailers', id, created_at, NULL, NULL FROM retailers
    UNION ALL SELECT 'retailer_inventory', id, created_at, stock_balance, NULL FROM retailer_inventory
    UNION ALL SELECT 'retailer_ledger', id, created_at, quantity_change, strftime(movement_date, '%Y-%m') FROM movements
)
