SELECT inventory_id, coalesce(sum(span) FILTER (held > 0), 0) AS days_in_stock,
       coalesce(sum(span) FILTER (held <= 0), 0) AS days_out_of_stock,
       sum(span * greatest(held, 0)::DOUBLE) / nullif(days_in_stock + days_out_of_stock, 0) AS mean_stock,
       sum(sold)::DOUBLE AS units_sold, units_sold / nullif(mean_stock, 0) AS turns,
       coalesce(sum(sold) FILTER (held_before > 0), 0)::DOUBLE * days_out_of_stock / nullif(days_in_stock, 0)
           AS lost_sales
FROM (
    SELECT *, if(lower(ledger_type) = 'sale' AND quantity_change < 0, -quantity_change, 0) AS sold,
           if(created_at IS NULL, NULL, balance_after) AS booked,
           last_value(booked IGNORE NULLS) OVER timeline AS held, lag(booked IGNORE NULLS) OVER timeline AS held_before,
           coalesce(lead(created_at) OVER timeline, max(created_at) OVER ()) AS until,
           (epoch_us(until) - epoch_us(created_at)) / 86400e6 AS span
    FROM movements WHERE inventory_id IS NOT NULL
    WINDOW timeline AS (PARTITION BY inventory_id ORDER BY place)
) GROUP BY 1
