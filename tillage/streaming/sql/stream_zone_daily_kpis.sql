SELECT entry_date, zone, state, count(*) AS entries, sum(units)::BIGINT AS quantity
FROM facts WHERE created_at IS NOT NULL GROUP BY 1, 2, 3
