SELECT farmer_mobile, count(*) AS estimated_entries, (sum(count(*)) OVER ())::BIGINT AS total_entries
FROM tickets WHERE farmer_mobile IS NOT NULL GROUP BY 1 QUALIFY estimated_entries * 500 >= total_entries
