SELECT inventory_id, movements, stock_in, stock_out, balance_after AS last_balance, created_at AS balance_at,
       coalesce(balance_after <= 0, false) AS is_out
FROM (
    SELECT inventory_id, count(*) AS movements, sum(greatest(quantity_change, 0)) AS stock_in,
           sum(greatest(-quantity_change, 0)) AS stock_out
    FROM retailer_ledger WHERE inventory_id IS NOT NULL GROUP BY 1
) LEFT JOIN (
    SELECT * FROM retailer_ledger WHERE balance_after IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY inventory_id ORDER BY created_at DESC NULLS LAST, id DESC, balance_after DESC) = 1
) USING (inventory_id)
