SELECT t.id, t.retailer_account_id, t.created_at, v.updated_at AS version_at, v.status, v.state, v.district,
       CASE v.state WHEN 'West Bengal' THEN 'East' WHEN 'Karnataka' THEN 'South 2' ELSE v.zone END AS zone
FROM (
    SELECT *, (SELECT coalesce(max(updated_at) FILTER (updated_at <= tickets.created_at), min(updated_at))
               FROM retailer_versions WHERE buyer_account_id = tickets.retailer_account_id) AS chosen
    FROM tickets
) t LEFT JOIN retailer_versions v
    ON v.buyer_account_id = t.retailer_account_id AND v.updated_at = t.chosen AND t.created_at IS NOT NULL
