SELECT b.year_month, bronze_rows, bronze_rows - valid_rows AS rejected_rows, valid_rows,
       coalesce(n, 0) - valid_rows AS added_rows, coalesce(n, 0) AS fact_rows, coalesce(unplaced, 0) AS no_geo_rows,
       valid_quantity, coalesce(units, 0)::BIGINT AS fact_quantity
FROM (
    SELECT year_month, count(*) AS bronze_rows, count(*) FILTER (quantity > 0 AND quantity < 10000) AS valid_rows,
           coalesce(sum(quantity) FILTER (quantity > 0 AND quantity < 10000), 0) AS valid_quantity
    FROM entry_rows GROUP BY 1
) b LEFT JOIN (
    SELECT year_month, count(*) AS n, count(*) - count(state) AS unplaced, sum(units) AS units FROM facts GROUP BY 1
) f ON f.year_month IS NOT DISTINCT FROM b.year_month
