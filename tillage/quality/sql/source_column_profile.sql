WITH cells AS (
    SELECT 'retailers' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM retailers)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'draw_entries', * FROM (SELECT COLUMNS(*)::VARCHAR FROM draw_entries)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'retailer_inventory', * FROM (SELECT COLUMNS(*)::VARCHAR FROM retailer_inventory)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'retailer_ledger', * FROM (SELECT COLUMNS(*)::VARCHAR FROM retailer_ledger)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), roll AS (
    SELECT table_name, column_name FROM information_schema.columns
    WHERE table_name IN ('retailers', 'draw_entries', 'retailer_inventory', 'retailer_ledger')
)
SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
       coalesce(sum(n) FILTER (trim(cell, ' ') = ''), 0)::BIGINT AS blank_count, count(cell) AS distinct_count,
       coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count
FROM roll LEFT JOIN (SELECT *, count(*) AS n FROM cells GROUP BY ALL) USING (table_name, column_name) GROUP BY 1, 2
