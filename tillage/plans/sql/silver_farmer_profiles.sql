-- Without the estimated unique_retailers.
SELECT farmer_mobile, trim(farmer_name, ' ') AS farmer_name, state, district,
       count(*) OVER history AS total_entries, (sum(units) OVER history)::BIGINT AS total_quantity,
       min(created_at) OVER history AS first_entry_date, max(created_at) OVER history AS last_entry_date,
       total_entries::INTEGER AS entry_rank_asc, 1 AS entry_rank_desc
FROM facts WINDOW history AS (PARTITION BY farmer_mobile)
QUALIFY row_number() OVER (history ORDER BY created_at DESC NULLS LAST, id DESC,
    trim(facts.farmer_name, ' ') DESC NULLS LAST, state DESC NULLS LAST, district DESC NULLS LAST) = 1
