WITH used AS (
    SELECT * FROM movements
    WHERE product_id IS NOT NULL AND inventory_id IS NOT NULL AND balance_after IS NOT NULL AND created_at IS NOT NULL
), days AS (
    SELECT product_id, unnest(generate_series(
        min(movement_date), (SELECT max(movement_date) FROM used), INTERVAL 1 DAY))::DATE AS stock_date
    FROM used GROUP BY 1
)
SELECT product_id, stock_date, count(*) AS positions, count(*) FILTER (closing <= 0) AS positions_out,
       sum(closing) AS closing_stock
FROM (
    SELECT product_id, stock_date, arg_max(balance_after, place) AS closing
    FROM days JOIN used USING (product_id) WHERE movement_date <= stock_date GROUP BY 1, 2, inventory_id
) GROUP BY 1, 2
