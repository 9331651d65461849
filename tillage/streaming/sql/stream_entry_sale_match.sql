SELECT t.id AS entry_id, inventory_ledger_id, t.created_at AS entry_at, l.created_at AS booked_at, quantity_change,
       l.id IS NOT NULL AS is_matched
FROM tickets t LEFT JOIN retailer_ledger l
    ON l.id = t.inventory_ledger_id AND epoch_us(l.created_at) >= epoch_us(t.created_at) - 600000000
        AND epoch_us(l.created_at) <= epoch_us(t.created_at) + 600000000
WHERE t.created_at IS NOT NULL
