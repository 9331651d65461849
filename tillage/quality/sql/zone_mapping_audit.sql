SELECT state, zone AS listed_zone,
       CASE state WHEN 'West Bengal' THEN 'East' WHEN 'Karnataka' THEN 'South 2' ELSE zone END AS effective_zone,
       effective_zone IS DISTINCT FROM zone AS overridden, count(*) AS retailer_rows, sum(sold)::BIGINT AS entries,
       count(DISTINCT [effective_zone]) OVER (PARTITION BY state) AS zones_in_state
FROM (SELECT *, (SELECT count(*) FROM tickets WHERE retailer_account_id = buyer_account_id) AS sold FROM retailers)
WHERE trim(state, ' ') <> '' GROUP BY state, zone
