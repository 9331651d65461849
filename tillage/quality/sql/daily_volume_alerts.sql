WITH events AS (
    SELECT 'draw_entries' AS table_name, entry_date AS event_date, id FROM entry_rows
    UNION ALL SELECT 'retailer_ledger', movement_date, id FROM movements
), days AS (
    SELECT table_name, unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS event_date
    FROM events GROUP BY 1
)
SELECT *, CASE WHEN count(*) OVER recent = 14 THEN median(row_count) OVER recent END AS baseline,
       CASE WHEN row_count < baseline / 2 THEN 'low' WHEN row_count > baseline * 2 THEN 'high' ELSE 'none' END AS alert
FROM (
    SELECT table_name, event_date, count(id) AS row_count
    FROM days LEFT JOIN events USING (table_name, event_date) GROUP BY 1, 2
) WINDOW recent AS (PARTITION BY table_name ORDER BY event_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
