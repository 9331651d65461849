SELECT z.zone, d::INTEGER AS day_of_week, h::INTEGER AS entry_hour, count(id) AS entries,
       coalesce(sum(units), 0)::BIGINT AS quantity, entries / sum(entries) OVER (PARTITION BY z.zone) AS share_of_zone
FROM (
    SELECT *, unnest(range(24)) AS h
    FROM (SELECT zone, unnest(range(1, 8)) AS d FROM facts WHERE created_at IS NOT NULL GROUP BY zone)
) z LEFT JOIN facts f ON f.zone IS NOT DISTINCT FROM z.zone AND dayofweek(entry_date) + 1 = d
    AND hour(created_at AT TIME ZONE 'UTC') = h
GROUP BY z.zone, d, h
