SELECT coalesce(l.account, i.account) AS retailer_account_id, coalesce(n, 0) AS movements,
       coalesce(received, 0) AS stock_in, coalesce(issued, 0) AS stock_out, stock_in - stock_out AS net_movement,
       coalesce(idle, 0) AS adjustments, coalesce(held, 0) AS positions, current_stock
FROM (
    SELECT retailer_account_id AS account, count(*) AS n, sum(greatest(quantity_change, 0)) AS received,
           sum(greatest(-quantity_change, 0)) AS issued, count(*) FILTER (coalesce(quantity_change, 0) = 0) AS idle
    FROM retailer_ledger GROUP BY 1
) l FULL JOIN (
    SELECT retailer_account_id AS account, count(*) AS held, sum(stock_balance) AS current_stock
    FROM retailer_inventory GROUP BY 1
) i ON l.account IS NOT DISTINCT FROM i.account
