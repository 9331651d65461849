SELECT ledger_id, coalesce(e.n, 0) AS entries, coalesce(e.amount, 0) AS entry_quantity, coalesce(l.n, 0) AS ledger_rows,
       coalesce(l.amount, 0) AS sold_quantity,
       CASE WHEN l.n IS NULL THEN 'no_movement' WHEN e.n IS NULL THEN 'no_entry'
            WHEN entry_quantity = sold_quantity THEN 'matched' ELSE 'mismatch' END AS status
FROM (
    SELECT inventory_ledger_id AS ledger_id, count(*) AS n, sum(quantity) AS amount
    FROM tickets WHERE inventory_ledger_id IS NOT NULL GROUP BY 1
) e FULL JOIN (
    SELECT id AS ledger_id, count(*) AS n, -sum(quantity_change) AS amount, bool_or(lower(ledger_type) = 'sale') AS sale
    FROM retailer_ledger GROUP BY 1
) l USING (ledger_id)
WHERE e.n IS NOT NULL OR sale
