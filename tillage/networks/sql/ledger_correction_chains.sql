WITH RECURSIVE parents AS (
    SELECT id, min(reference_id) AS parent_id FROM retailer_ledger
    WHERE reference_id IN (SELECT id FROM retailer_ledger) GROUP BY 1
), descent AS (
    SELECT id, parent_id AS root_id, 1 AS depth FROM parents WHERE parent_id NOT IN (SELECT id FROM parents)
    UNION ALL SELECT parents.id, root_id, depth + 1 FROM descent JOIN parents ON parent_id = descent.id
)
SELECT id, parent_id, root_id, depth, root_id IS NULL AS is_looped FROM parents LEFT JOIN descent USING (id)
