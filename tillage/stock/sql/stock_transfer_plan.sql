WITH homes AS (
    SELECT buyer_account_id AS retailer_account_id, state, district FROM retailers
    WHERE trim(state, ' ') <> '' AND district IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY buyer_account_id ORDER BY updated_at DESC NULLS LAST, state DESC, district DESC) = 1
), positions AS (
    FROM retailer_inventory QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST,
        stock_balance DESC NULLS LAST, retailer_account_id DESC NULLS LAST, product_id DESC NULLS LAST) = 1
), stocks AS (
    SELECT retailer_account_id, product_id, greatest(sum(stock_balance), 0) AS stock
    FROM positions WHERE product_id IS NOT NULL GROUP BY 1, 2
), sales AS (
    SELECT retailer_account_id, product_id, -sum(quantity_change) AS recent FROM movements
    WHERE lower(ledger_type) = 'sale' AND quantity_change < 0
        AND movement_date > (SELECT max(movement_date) FROM movements) - 28
    GROUP BY 1, 2
), shelves AS (
    SELECT *, coalesce(recent, 0) AS sold, stock + stock >= sold AS is_spare,
           (CASE WHEN is_spare THEN floor(stock - sold - sold) ELSE ceil(sold - stock) END)::BIGINT AS size
    FROM stocks JOIN homes USING (retailer_account_id) LEFT JOIN sales USING (retailer_account_id, product_id)
), laid_out AS (
    SELECT *, sum(size) OVER (
        PARTITION BY state, district, product_id, is_spare ORDER BY size DESC, retailer_account_id) AS high
    FROM shelves WHERE size > 0
)
SELECT state, district, product_id, g.retailer_account_id AS from_account, t.retailer_account_id AS to_account,
       (least(g.high, t.high) - greatest(g.high - g.size, t.high - t.size))::BIGINT AS units
FROM laid_out g JOIN laid_out t USING (state, district, product_id)
WHERE g.is_spare AND NOT t.is_spare AND units > 0
