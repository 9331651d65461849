SELECT * FROM (
    SELECT 'draw_entries' AS source_table, id, retailer_account_id AS account_id, quantity, NULL AS state,
           CASE WHEN quantity IS NULL THEN 'null_quantity' WHEN quantity <= 0 THEN 'not_positive'
                WHEN quantity >= 10000 THEN 'too_large' END AS reason
    FROM draw_entries
    UNION ALL SELECT 'retailers', id, buyer_account_id, NULL, state,
           CASE WHEN state IS NULL THEN 'null_state' WHEN trim(state, ' ') = '' THEN 'blank_state' END
    FROM retailers
) WHERE reason IS NOT NULL
