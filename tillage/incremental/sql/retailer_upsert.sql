SELECT * FROM retailer_rows
QUALIFY row_number() OVER (PARTITION BY id ORDER BY
    updated_at DESC NULLS LAST, change_id DESC NULLS LAST, manufacturer_id DESC NULLS LAST,
    buyer_account_id DESC NULLS LAST, created_at DESC NULLS LAST, erp_code DESC NULLS LAST, status DESC NULLS LAST,
    state DESC NULLS LAST, district DESC NULLS LAST, sub_district DESC NULLS LAST, sales_region DESC NULLS LAST,
    zone DESC NULLS LAST, mdt_hq DESC NULLS LAST, legal_name DESC NULLS LAST, first_name DESC NULLS LAST,
    last_name DESC NULLS LAST, phone_number DESC NULLS LAST) = 1
