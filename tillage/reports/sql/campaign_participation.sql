SELECT year_month, count(*) AS active_farmers, count(*) FILTER (is_new) AS new_farmers,
       count(*) FILTER (NOT is_new) AS returning_farmers,
       (sum(new_farmers) OVER (ORDER BY year_month))::BIGINT AS farmers_to_date
FROM (
    SELECT DISTINCT farmer_mobile, year_month, year_month = min(year_month) OVER (PARTITION BY farmer_mobile) AS is_new
    FROM tickets WHERE farmer_mobile IS NOT NULL AND created_at IS NOT NULL
) GROUP BY year_month
