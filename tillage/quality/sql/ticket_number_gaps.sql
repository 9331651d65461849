WITH issued AS (
    SELECT rtrim(ticket_number, '0123456789') AS series,
           TRY_CAST(regexp_extract(ticket_number, '[0-9]+$') AS DECIMAL(38, 0)) AS serial,
           min(created_at) AS issued_at, count(*) AS entries
    FROM draw_entries GROUP BY 1, 2
)
(SELECT series, serial + 1 AS first_missing, lead(serial) OVER numbers - 1 AS last_missing,
        last_missing - serial AS missing, issued_at AS after_ticket_at, lead(issued_at) OVER numbers AS before_ticket_at
 FROM issued WHERE serial IS NOT NULL WINDOW numbers AS (PARTITION BY series ORDER BY serial) QUALIFY missing > 0)
UNION ALL BY NAME
SELECT series, entries AS unreadable FROM issued WHERE serial IS NULL
