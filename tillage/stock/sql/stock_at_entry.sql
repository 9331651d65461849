SELECT t.id, t.retailer_account_id, t.product_id, t.created_at, m.id AS ledger_id, m.created_at AS balance_at,
       m.balance_after,
       CASE WHEN m.id IS NULL THEN 'unknown' WHEN m.balance_after < 0 THEN 'oversold' ELSE 'covered' END AS status
FROM (
    SELECT *, (SELECT max(place) FROM movements
               WHERE retailer_account_id = tickets.retailer_account_id AND product_id = tickets.product_id
                   AND created_at <= tickets.created_at AND balance_after IS NOT NULL) AS place
    FROM tickets
) t LEFT JOIN movements m USING (place)
