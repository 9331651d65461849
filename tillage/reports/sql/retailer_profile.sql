SELECT buyer_account_id AS retailer_id, legal_name, status, coalesce(n, 0) AS total_entries,
       coalesce(units, 0)::BIGINT AS total_quantity, coalesce(farmers, 0) AS unique_farmers,
       coalesce(dates, 0) AS active_days, units / n AS mean_quantity, last_entry_date
FROM retailers LEFT JOIN (
    SELECT retailer_account_id, count(*) AS n, sum(units) AS units, count(DISTINCT farmer_mobile) AS farmers,
           count(DISTINCT entry_date) AS dates, max(entry_date) AS last_entry_date
    FROM facts GROUP BY ALL
) ON retailer_account_id = buyer_account_id
