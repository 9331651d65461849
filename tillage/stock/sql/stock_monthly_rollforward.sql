WITH used AS (
    SELECT *, date_trunc('month', movement_date) AS first_day FROM movements
    WHERE retailer_account_id IS NOT NULL AND product_id IS NOT NULL AND created_at IS NOT NULL
), months AS (
    SELECT retailer_account_id, product_id,
           unnest(generate_series(min(first_day), (SELECT max(first_day) FROM used), INTERVAL 1 MONTH)) AS period
    FROM used GROUP BY 1, 2
)
SELECT retailer_account_id, product_id, strftime(period, '%Y-%m') AS year_month,
       coalesce(sum(quantity_change) FILTER (first_day < period), 0) AS opening_stock,
       coalesce(sum(quantity_change) FILTER (first_day = period AND quantity_change > 0), 0) AS stock_in,
       coalesce(sum(-quantity_change) FILTER (first_day = period AND quantity_change < 0), 0) AS stock_out,
       coalesce(sum(quantity_change) FILTER (first_day <= period), 0) AS closing_stock
FROM months JOIN used USING (retailer_account_id, product_id) GROUP BY 1, 2, 3
