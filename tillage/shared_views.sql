-- Views that the SQL definitions of the jobs share. They assume the default campaign rules.
WITH entry_rows AS (
    SELECT *, (created_at AT TIME ZONE 'UTC')::DATE AS entry_date,
           strftime(created_at AT TIME ZONE 'UTC', '%Y-%m') AS year_month
    FROM draw_entries
), tickets AS (
    SELECT *, trunc(quantity)::INTEGER AS units,
           CASE WHEN farmer_mobile NOT IN ('', '0000000000') THEN farmer_mobile END AS farmer
    FROM entry_rows WHERE quantity > 0 AND quantity < 10000
), links AS (
    SELECT DISTINCT retailer_account_id AS account, farmer
    FROM tickets WHERE retailer_account_id IS NOT NULL AND farmer IS NOT NULL
), listings AS (
    SELECT buyer_account_id, state, district, sub_district, sales_region,
           CASE state WHEN 'West Bengal' THEN 'East' WHEN 'Karnataka' THEN 'South 2' ELSE zone END AS zone,
           mdt_hq, status, erp_code
    FROM retailers WHERE trim(state, ' ') <> ''
), facts AS (
    SELECT t.*, l.* EXCLUDE (buyer_account_id)
    FROM tickets t LEFT JOIN listings l ON t.retailer_account_id = l.buyer_account_id
), campaign_days AS (
    SELECT unnest(generate_series(min(entry_date), max(entry_date), INTERVAL 1 DAY))::DATE AS entry_date FROM tickets
), movements AS (
    SELECT *, (created_at AT TIME ZONE 'UTC')::DATE AS movement_date,
           row_number() OVER (ORDER BY
               created_at NULLS FIRST, id, inventory_id NULLS FIRST, retailer_account_id NULLS FIRST,
               product_id NULLS FIRST, manufacturer_id NULLS FIRST, quantity_change NULLS FIRST,
               balance_after NULLS FIRST, ledger_type NULLS FIRST, actor_type NULLS FIRST,
               actor_id NULLS FIRST, reference_id NULLS FIRST) AS place
    FROM retailer_ledger
), retailer_rows AS (
    SELECT *, NULL::BIGINT AS change_id FROM retailers UNION ALL BY NAME SELECT * FROM retailer_changes
), retailer_versions AS (
    SELECT * FROM retailer_rows WHERE buyer_account_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY buyer_account_id, updated_at ORDER BY change_id DESC NULLS LAST,
        status DESC NULLS LAST, state DESC NULLS LAST, district DESC NULLS LAST, zone DESC NULLS LAST) = 1
), changed_entries AS (
    SELECT *, NULL::BIGINT AS change_id FROM draw_entries WHERE id NOT IN (SELECT id FROM entry_changes)
    UNION ALL BY NAME
    (SELECT * FROM entry_changes QUALIFY change_id = max(change_id) OVER (PARTITION BY id))
), new_movements AS (
    SELECT * FROM ledger_changes WHERE id NOT IN (SELECT id FROM retailer_ledger)
    QUALIFY change_id = max(change_id) OVER (PARTITION BY id)
)
