SELECT retailer_account_id AS retailer_id, count(*) AS total_entries, sum(units)::BIGINT AS total_quantity,
       count(DISTINCT farmer_mobile) AS unique_farmers, min(entry_date) AS first_entry_date,
       max(entry_date) AS last_entry_date, (rank() OVER (ORDER BY total_entries DESC))::INTEGER AS rank_overall
FROM tickets GROUP BY 1
