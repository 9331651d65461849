WITH uses AS (
    SELECT 1 AS rule, retailer_account_id AS key, key IN (SELECT buyer_account_id FROM retailers) AS known
    FROM draw_entries
    UNION ALL SELECT 2, retailer_account_id AS key, key IN (SELECT buyer_account_id FROM retailers)
    FROM retailer_inventory
    UNION ALL SELECT 3, retailer_account_id AS key, key IN (SELECT buyer_account_id FROM retailers)
    FROM retailer_ledger
    UNION ALL SELECT 4, inventory_ledger_id AS key, key IN (SELECT id FROM retailer_ledger) FROM draw_entries
    UNION ALL SELECT 5, inventory_id AS key, key IN (SELECT id FROM retailer_inventory) FROM retailer_ledger
)
SELECT table_name, column_name, count(uses.rule) AS row_count, count(uses.rule) - count(key) AS null_rows,
       count(key) FILTER (known IS NOT TRUE) AS orphan_rows,
       count(DISTINCT key) FILTER (known IS NOT TRUE) AS orphan_keys
FROM (
    VALUES (1, 'draw_entries', 'retailer_account_id'), (2, 'retailer_inventory', 'retailer_account_id'),
           (3, 'retailer_ledger', 'retailer_account_id'), (4, 'draw_entries', 'inventory_ledger_id'),
           (5, 'retailer_ledger', 'inventory_id')
) rules (rule, table_name, column_name) LEFT JOIN uses USING (rule) GROUP BY 1, 2
