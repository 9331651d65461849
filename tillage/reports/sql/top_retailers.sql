SELECT kpi, scope, retailer_id, legal_name, state, zone, sales_region, district, kpi_value,
       (rank() OVER (PARTITION BY kpi, scope, CASE scope WHEN 'zone' THEN zone WHEN 'state' THEN state END
                     ORDER BY kpi_value DESC))::INTEGER AS kpi_rank
FROM (
    SELECT totals.*, legal_name, unnest(['overall', 'zone', 'state']) AS scope
    FROM (
        SELECT kpi, retailer_account_id AS retailer_id, state, zone, sales_region, district,
               sum(amount)::BIGINT AS kpi_value
        FROM (SELECT *, unnest(['entries', 'quantity']) AS kpi, unnest([1, units]) AS amount FROM facts) GROUP BY ALL
    ) totals LEFT JOIN retailers ON buyer_account_id = retailer_id
) QUALIFY kpi_rank <= 10
