WITH accounts AS (
    SELECT retailer_account_id, sum(units)::BIGINT AS total_quantity, nullif(sum(total_quantity) OVER (), 0) AS grand
    FROM tickets WHERE retailer_account_id IS NOT NULL GROUP BY 1
)
SELECT retailer_account_id, total_quantity, total_quantity / grand AS share, above / grand AS share_above,
       CASE WHEN share_above < 0.8 THEN 'A' WHEN share_above < 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM (
    SELECT *, (SELECT coalesce(sum(total_quantity), 0) FROM accounts WHERE total_quantity > a.total_quantity) AS above
    FROM accounts a
)
