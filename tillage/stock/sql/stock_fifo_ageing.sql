WITH used AS (
    SELECT *, sum(greatest(quantity_change, 0)) OVER timeline AS taken_in,
           sum(greatest(-quantity_change, 0)) OVER timeline AS given_out,
           sum(greatest(-quantity_change, 0)) OVER (PARTITION BY inventory_id) AS all_out,
           max(created_at) OVER () AS last_at
    FROM movements WHERE inventory_id IS NOT NULL AND created_at IS NOT NULL
    WINDOW timeline AS (PARTITION BY inventory_id ORDER BY place)
)
SELECT id, inventory_id, created_at AS received_at, quantity_change AS received,
       greatest(least(taken_in - all_out, quantity_change), 0) AS remaining, sold_out_at,
       greatest((coalesce(sold_out_at, last_at) AT TIME ZONE 'UTC')::DATE - movement_date, 0)::INTEGER AS age_days
FROM (
    SELECT *, (SELECT min(created_at) FROM used
               WHERE inventory_id = receipt.inventory_id AND given_out >= receipt.taken_in) AS sold_out_at
    FROM used receipt WHERE quantity_change > 0
)
