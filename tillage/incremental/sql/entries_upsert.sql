SELECT * EXCLUDE (change_id), strftime(created_at AT TIME ZONE 'UTC', '%Y-%m') AS year_month, change_id
FROM changed_entries
