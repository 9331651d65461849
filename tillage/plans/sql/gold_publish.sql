SELECT 'fact_entries' AS table_name, count(*) AS row_count, 15 AS column_count, count(DISTINCT id) AS distinct_keys
FROM facts
UNION ALL SELECT 'dim_date', count(*), 11, count(*) FROM campaign_days
UNION ALL SELECT 'dim_retailer', count(*), 11, count(DISTINCT buyer_account_id) FROM retailers
UNION ALL SELECT 'retailer_leaderboard', count(*), 16, count(DISTINCT retailer_account_id)
FROM (SELECT DISTINCT retailer_account_id, state, zone, sales_region, district FROM facts)
LEFT JOIN retailers ON buyer_account_id = retailer_account_id
