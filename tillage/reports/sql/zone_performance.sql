SELECT kpi, zone, sum(amount)::BIGINT AS kpi_value, count(DISTINCT retailer_account_id) AS active_retailers,
       kpi_value / nullif(sum(kpi_value) OVER (PARTITION BY kpi), 0) AS share
FROM (SELECT *, unnest(['entries', 'quantity']) AS kpi, unnest([1, units]) AS amount FROM facts)
GROUP BY kpi, zone
