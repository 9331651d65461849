SELECT CASE grouping(zone, state, district) WHEN 0 THEN 'district' WHEN 1 THEN 'state' WHEN 3 THEN 'zone' ELSE 'total'
       END AS geo_level, zone, state, district, count(*) AS entries, sum(units)::BIGINT AS quantity,
       count(DISTINCT retailer_account_id) AS active_retailers
FROM facts GROUP BY ROLLUP (zone, state, district) HAVING count(*) > 0
