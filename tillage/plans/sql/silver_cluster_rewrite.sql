-- Without file_count, which depends on the layout.
SELECT 'entries_enriched' AS table_name, retailer_account_id AS cluster_key, state, count(*) AS row_count
FROM facts GROUP BY ALL
UNION ALL SELECT DISTINCT 'farmer_profiles', farmer_mobile, NULL, 1 FROM facts
UNION ALL SELECT 'ledger_enriched', retailer_account_id, NULL, count(*) FROM retailer_ledger GROUP BY ALL
