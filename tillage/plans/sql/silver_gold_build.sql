SELECT layer, table_name, row_count, coalesce(total, 0)::BIGINT AS control_total FROM (
    SELECT 'silver' AS layer, 'entries_enriched' AS table_name, count(*) AS row_count, sum(units) AS total FROM facts
    UNION ALL SELECT 'silver', 'farmer_profiles', count(DISTINCT [farmer_mobile]), sum(units) FROM facts
    UNION ALL SELECT 'silver', 'ledger_enriched', count(*), sum(TRY_CAST(trunc(quantity_change) AS INTEGER))
    FROM retailer_ledger
    UNION ALL SELECT 'gold', 'fact_entries', count(*), sum(units) FROM facts
    UNION ALL SELECT 'gold', 'dim_date', count(*), count(*) * (count(*) + 1) // 2 FROM campaign_days
    UNION ALL SELECT 'gold', 'dim_retailer', count(*), 0 FROM retailers
    UNION ALL SELECT 'gold', 'retailer_leaderboard', count(*), sum(units)
    FROM (SELECT retailer_account_id, state, zone, sales_region, district, sum(units) AS units FROM facts GROUP BY ALL)
    LEFT JOIN retailers ON buyer_account_id = retailer_account_id
)
