SELECT count(*) AS total_entries, coalesce(sum(units), 0)::BIGINT AS total_quantity,
       count(DISTINCT retailer_account_id) AS active_retailers, count(DISTINCT farmer_mobile) AS unique_farmers,
       min(entry_date) AS first_entry_date, max(entry_date) AS last_entry_date
FROM facts
