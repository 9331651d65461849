SELECT entry_date, (row_number() OVER days)::INTEGER AS campaign_day, entries, quantity,
       (sum(entries) OVER days)::BIGINT AS entries_to_date, (sum(quantity) OVER days)::BIGINT AS quantity_to_date
FROM (
    SELECT entry_date, count(id) AS entries, coalesce(sum(units), 0)::BIGINT AS quantity
    FROM campaign_days LEFT JOIN facts USING (entry_date) GROUP BY ALL
) WINDOW days AS (ORDER BY entry_date)
