SELECT d.retailer_account_id, d.entry_date, count(*) FILTER (t.entry_date = d.entry_date) AS entries,
       count(*) FILTER (t.entry_date >= d.entry_date - 6) AS entries_7d, count(*) AS entries_28d,
       sum(units)::BIGINT AS quantity_28d, count(DISTINCT farmer) AS farmers_28d
FROM (SELECT DISTINCT retailer_account_id, entry_date FROM tickets) d JOIN tickets t
    ON t.retailer_account_id = d.retailer_account_id AND t.entry_date BETWEEN d.entry_date - 27 AND d.entry_date
GROUP BY 1, 2
