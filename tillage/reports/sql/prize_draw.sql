SELECT year_month, (row_number() OVER (PARTITION BY year_month ORDER BY lot, farmer_mobile))::INTEGER AS prize_rank,
       farmer_mobile, entry_id, lot
FROM (
    SELECT year_month, farmer_mobile, arg_min(id, sha256('draw-1:' || id)) AS entry_id,
           min(sha256('draw-1:' || id)) AS lot
    FROM tickets WHERE farmer IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL
) QUALIFY prize_rank <= 10
