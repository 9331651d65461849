SELECT buyer_account_id AS retailer_id, (row_number() OVER periods)::INTEGER AS version_no, status, state, district,
       zone, updated_at AS valid_from, lead(updated_at) OVER periods AS valid_to, valid_to IS NULL AS is_current
FROM (
    SELECT * FROM retailer_versions
    QUALIFY [status, state, district, zone] IS DISTINCT FROM
        lag([status, state, district, zone]) OVER (PARTITION BY buyer_account_id ORDER BY updated_at)
) WINDOW periods AS (PARTITION BY buyer_account_id ORDER BY updated_at)
