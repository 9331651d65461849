WITH polls AS (
    SELECT here.account, state, count(DISTINCT here.farmer) AS n
    FROM links here JOIN links there USING (farmer) JOIN listings ON buyer_account_id = there.account GROUP BY 1, 2
)
SELECT retailer_account_id, entries, first(state ORDER BY n DESC, state) AS suggested_state,
       coalesce(max(n), 0) AS votes, coalesce(sum(n), 0)::BIGINT AS total_votes
FROM (
    SELECT retailer_account_id, count(*) AS entries FROM facts
    WHERE state IS NULL AND retailer_account_id IS NOT NULL GROUP BY 1
) LEFT JOIN polls ON account = retailer_account_id GROUP BY 1, 2
