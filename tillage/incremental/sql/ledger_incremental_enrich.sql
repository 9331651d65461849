SELECT id, retailer_account_id, created_at, change_id IS NOT NULL AS is_new,
       (row_number() OVER timeline)::INTEGER AS movement_number,
       TRY_CAST(trunc(lag(balance_after) OVER timeline) AS INTEGER) AS prev_balance,
       TRY_CAST(trunc(lead(balance_after) OVER timeline) AS INTEGER) AS next_balance,
       TRY_CAST(trunc(sum(greatest(quantity_change, 0)) OVER timeline) AS INTEGER) AS running_stock_in,
       TRY_CAST(trunc(sum(greatest(-quantity_change, 0)) OVER timeline) AS INTEGER) AS running_stock_out
FROM (SELECT * FROM retailer_ledger UNION ALL BY NAME SELECT * FROM new_movements)
WINDOW timeline AS (PARTITION BY retailer_account_id ORDER BY
    created_at NULLS FIRST, id, inventory_id NULLS FIRST, product_id NULLS FIRST, manufacturer_id NULLS FIRST,
    quantity_change NULLS FIRST, balance_after NULLS FIRST, ledger_type NULLS FIRST, actor_type NULLS FIRST,
    actor_id NULLS FIRST, reference_id NULLS FIRST ROWS UNBOUNDED PRECEDING)
