SELECT inventory_id, stock_balance, coalesce(n, 0) AS movements, coalesce(total, 0) AS ledger_sum, ledger_balance,
       CASE WHEN s.inventory_id IS NULL THEN 'no_inventory' WHEN n IS NULL THEN 'no_ledger'
            WHEN stock_balance IS NULL OR ledger_balance IS NULL THEN 'unknown'
            WHEN stock_balance = ledger_balance THEN 'matched' ELSE 'mismatch' END AS status
FROM (
    SELECT id AS inventory_id, stock_balance FROM retailer_inventory
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, stock_balance DESC NULLS LAST) = 1
) s FULL JOIN (
    SELECT inventory_id, count(*) AS n, sum(quantity_change) AS total, arg_max(balance_after, place) AS ledger_balance
    FROM movements WHERE inventory_id IS NOT NULL GROUP BY 1
) USING (inventory_id)
