SELECT id, farmer_mobile, created_at, units AS quantity,
       (row_number() OVER (history ORDER BY created_at NULLS FIRST, id, units))::INTEGER AS entry_rank_asc,
       (count(*) OVER history + 1 - entry_rank_asc)::INTEGER AS entry_rank_desc,
       count(*) OVER history AS total_entries, (sum(units) OVER history)::BIGINT AS total_quantity,
       min(created_at) OVER history AS first_entry_date, max(created_at) OVER history AS last_entry_date
FROM facts WINDOW history AS (PARTITION BY farmer_mobile)
