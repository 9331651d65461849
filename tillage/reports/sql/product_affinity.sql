WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS holding, count(DISTINCT basket) OVER () AS all_baskets
    FROM (
        SELECT DISTINCT dense_rank() OVER (ORDER BY farmer, retailer_account_id, entry_date) AS basket, product_id
        FROM tickets
        WHERE farmer IS NOT NULL AND retailer_account_id IS NOT NULL AND product_id IS NOT NULL
            AND created_at IS NOT NULL
    )
)
SELECT a.product_id, b.product_id AS other_product_id, count(*) AS baskets, baskets / a.holding AS confidence,
       confidence / (b.holding / a.all_baskets) AS lift
FROM contents a JOIN contents b ON a.basket = b.basket AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.holding, b.holding, a.all_baskets HAVING count(*) >= 2
