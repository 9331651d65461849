SELECT *, quantity / nullif(sum(quantity) OVER (PARTITION BY state), 0) AS share_of_state,
       share_of_state / nullif(sum(quantity) OVER (PARTITION BY product_id) / nullif(sum(quantity) OVER (), 0), 0)
           AS mix_index,
       (rank() OVER (PARTITION BY state ORDER BY quantity DESC))::INTEGER AS rank_in_state
FROM (
    SELECT state, product_id, count(*) AS entries, sum(units)::BIGINT AS quantity
    FROM facts WHERE product_id IS NOT NULL GROUP BY ALL
)
