SELECT kpi, zone, state, sum(amount)::BIGINT AS kpi_value,
       kpi_value / nullif(sum(kpi_value) OVER (PARTITION BY kpi, zone), 0) AS share_of_zone,
       (rank() OVER (PARTITION BY kpi, zone ORDER BY kpi_value DESC))::INTEGER AS rank_in_zone
FROM (SELECT *, unnest(['entries', 'quantity']) AS kpi, unnest([1, units]) AS amount FROM facts)
GROUP BY kpi, zone, state
