SELECT unnest(layers) AS layer, table_name, row_count FROM (
    SELECT ['bronze'] AS layers, 'retailers' AS table_name, count(*) AS row_count FROM retailers
    UNION ALL SELECT ['bronze'], 'draw_entries', count(*) FROM draw_entries
    UNION ALL SELECT ['bronze'], 'retailer_inventory', count(*) FROM retailer_inventory
    UNION ALL SELECT ['bronze'], 'retailer_ledger', count(*) FROM retailer_ledger
    UNION ALL SELECT ['silver'], 'entries_enriched', count(*) FROM facts
    UNION ALL SELECT ['silver'], 'farmer_profiles', count(DISTINCT [farmer_mobile]) FROM facts
    UNION ALL SELECT ['silver'], 'ledger_enriched', count(*) FROM retailer_ledger
    UNION ALL SELECT ['gold', 'serving'], 'fact_entries', count(*) FROM facts
    UNION ALL SELECT ['gold', 'serving'], 'dim_date', count(*) FROM campaign_days
    UNION ALL SELECT ['gold', 'serving'], 'dim_retailer', count(*) FROM retailers
    UNION ALL SELECT ['gold', 'serving'], 'retailer_leaderboard', count(*)
    FROM (SELECT DISTINCT retailer_account_id, state, zone, sales_region, district FROM facts)
    LEFT JOIN retailers ON buyer_account_id = retailer_account_id
)
