SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY active_days) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_quantity) - 1) // count(*) OVER ())::INTEGER AS quantity_score
FROM (
    SELECT farmer_mobile, (max(max(entry_date)) OVER () - max(entry_date))::INTEGER AS recency_days,
           count(DISTINCT entry_date) AS active_days, sum(units)::BIGINT AS total_quantity
    FROM tickets WHERE farmer IS NOT NULL AND created_at IS NOT NULL GROUP BY 1
)
