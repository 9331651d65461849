SELECT buyer_account_id AS retailer_id, erp_code, legal_name, state, district, sub_district, sales_region, zone,
       mdt_hq, status, concat_ws(' ', first_name, last_name) AS retailer_full_name
FROM retailers
