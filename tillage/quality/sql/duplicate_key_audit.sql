SELECT * FROM (
    SELECT 'retailers' AS table_name, 'id' AS column_name, id AS key_value, count(*) AS row_count,
           count(DISTINCT t) AS distinct_rows FROM retailers t GROUP BY 3
    UNION ALL SELECT 'retailers', 'buyer_account_id', buyer_account_id, count(*), count(DISTINCT t)
    FROM retailers t GROUP BY 3
    UNION ALL SELECT 'draw_entries', 'id', id, count(*), count(DISTINCT t) FROM draw_entries t GROUP BY 3
    UNION ALL SELECT 'draw_entries', 'ticket_number', ticket_number, count(*), count(DISTINCT t)
    FROM draw_entries t GROUP BY 3
    UNION ALL SELECT 'retailer_inventory', 'id', id, count(*), count(DISTINCT t) FROM retailer_inventory t GROUP BY 3
    UNION ALL SELECT 'retailer_ledger', 'id', id, count(*), count(DISTINCT t) FROM retailer_ledger t GROUP BY 3
) WHERE key_value IS NOT NULL AND row_count > 1
