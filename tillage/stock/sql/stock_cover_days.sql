SELECT retailer_account_id, product_id, current_stock, coalesce(sold, 0) AS sold_28d,
       28 * greatest(current_stock, 0)::DOUBLE / nullif(sold_28d, 0)::DOUBLE AS cover_days,
       CASE WHEN current_stock <= 0 THEN 'out' WHEN sold_28d = 0 THEN 'idle'
            WHEN current_stock + current_stock < sold_28d THEN 'reorder' ELSE 'ok' END AS status
FROM (
    SELECT retailer_account_id, product_id, coalesce(sum(stock_balance), 0) AS current_stock FROM retailer_inventory
    WHERE retailer_account_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2
) LEFT JOIN (
    SELECT retailer_account_id, product_id, -sum(quantity_change) AS sold FROM movements
    WHERE lower(ledger_type) = 'sale' AND quantity_change < 0
        AND movement_date > (SELECT max(movement_date) FROM movements) - 28
    GROUP BY 1, 2
) USING (retailer_account_id, product_id)
