SELECT id, inventory_id, created_at,
       lag(balance_after) OVER (PARTITION BY inventory_id ORDER BY first_place) AS prev_balance,
       prev_balance + coalesce(quantity_change, 0) AS expected_balance, balance_after,
       balance_after - expected_balance AS difference
FROM (SELECT * EXCLUDE (place), min(place) AS first_place FROM movements GROUP BY ALL)
WHERE inventory_id IS NOT NULL AND created_at IS NOT NULL QUALIFY difference <> 0
