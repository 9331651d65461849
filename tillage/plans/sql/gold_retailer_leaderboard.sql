SELECT totals.*, r.legal_name,
       CASE WHEN r.id IS NOT NULL THEN concat_ws(' ', r.first_name, r.last_name) END AS retailer_full_name, r.erp_code,
       (rank() OVER (PARTITION BY totals.zone ORDER BY total_entries DESC))::INTEGER AS rank_in_zone,
       (rank() OVER (PARTITION BY totals.state ORDER BY total_entries DESC))::INTEGER AS rank_in_state,
       (rank() OVER (ORDER BY total_entries DESC))::INTEGER AS rank_overall
FROM (
    SELECT retailer_account_id AS retailer_id, state, zone, sales_region, district, count(*) AS total_entries,
           sum(units)::BIGINT AS total_quantity, count(DISTINCT farmer_mobile) AS unique_farmers,
           min(entry_date) AS first_entry_date, max(entry_date) AS last_entry_date
    FROM facts GROUP BY ALL
) totals LEFT JOIN retailers r ON r.buyer_account_id = totals.retailer_id
