SELECT *, lag(kpi_value) OVER (PARTITION BY kpi ORDER BY year_month) AS prior_value,
       kpi_value - prior_value AS value_change, 100 * value_change / nullif(prior_value, 0) AS percent_change
FROM (
    SELECT unnest(['entries', 'quantity']) AS kpi, year_month, unnest([entries, quantity]) AS kpi_value
    FROM (
        SELECT strftime(entry_date, '%Y-%m') AS year_month, count(id) AS entries,
               coalesce(sum(units), 0)::BIGINT AS quantity
        FROM campaign_days LEFT JOIN facts USING (entry_date) GROUP BY 1
    )
)
