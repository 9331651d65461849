WITH versions AS (
    SELECT *, strftime(created_at AT TIME ZONE 'UTC', '%Y-%m') AS year_month FROM (
        SELECT 'retailers' AS table_name, * FROM retailer_rows
        UNION ALL BY NAME SELECT 'draw_entries' AS table_name, * FROM draw_entries
        UNION ALL BY NAME SELECT 'draw_entries' AS table_name, * FROM entry_changes
        UNION ALL BY NAME SELECT 'retailer_ledger' AS table_name, * FROM retailer_ledger
        UNION ALL BY NAME SELECT 'retailer_ledger' AS table_name, * FROM ledger_changes
    )
), packed AS (
    SELECT table_name, id, change_id, year_month, coalesce(updated_at, '-infinity') AS edited_at,
           struct_pack(*COLUMNS(* EXCLUDE (change_id))) AS content
    FROM versions
), latest AS (
    SELECT *, count(*) OVER same_id AS sent FROM packed WHERE change_id IS NOT NULL
    WINDOW same_id AS (PARTITION BY table_name, id)
    QUALIFY row_number() OVER (same_id ORDER BY edited_at DESC, change_id DESC) = 1
)
SELECT table_name, year_month, kind, count(*) AS ids, sum(sent)::BIGINT AS feed_rows FROM (
    SELECT l.table_name, l.year_month, l.sent,
           CASE WHEN count(s.id) = 0 THEN 'new' WHEN bool_and(s.content IS NOT DISTINCT FROM l.content) THEN 'replay'
                WHEN l.table_name = 'retailer_ledger' OR bool_or(s.edited_at > l.edited_at) THEN 'ignored'
                WHEN bool_or(s.year_month IS DISTINCT FROM l.year_month) THEN 'moved' ELSE 'edited' END AS kind
    FROM latest l LEFT JOIN (FROM packed WHERE change_id IS NULL) s ON s.table_name = l.table_name AND s.id = l.id
    GROUP BY l.table_name, l.id, l.year_month, l.sent
) GROUP BY ALL
