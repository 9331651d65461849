SELECT coalesce(s.id, m.inventory_id) AS inventory_id, s.stock_balance AS old_balance,
       coalesce(m.n, 0) AS new_movements,
       CASE WHEN m.n IS NULL THEN s.stock_balance ELSE coalesce(s.stock_balance, 0) + m.change END AS stock_balance,
       greatest(s.updated_at, m.moved_at) AS updated_at, s.id IS NULL AS is_new
FROM (
    SELECT * FROM retailer_inventory
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, stock_balance DESC NULLS LAST) = 1
) s FULL JOIN (
    SELECT inventory_id, count(*) AS n, coalesce(sum(quantity_change), 0) AS change, max(created_at) AS moved_at
    FROM new_movements WHERE inventory_id IS NOT NULL GROUP BY ALL
) m ON s.id = m.inventory_id
