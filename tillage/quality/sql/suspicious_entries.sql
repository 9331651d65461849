SELECT * FROM (
    SELECT id, ticket_number, farmer_mobile, retailer_account_id, created_at,
           EXISTS (FROM retailers
                   WHERE buyer_account_id = t.retailer_account_id AND phone_number = t.farmer) AS own_number,
           EXISTS (FROM tickets WHERE ticket_number = t.ticket_number AND id <> t.id) AS reused_ticket,
           (SELECT count(*) FROM tickets WHERE farmer = t.farmer
                AND epoch_us(t.created_at) - epoch_us(created_at) BETWEEN 0 AND 600000000) >= 8 AS in_burst
    FROM tickets t
) WHERE own_number OR reused_ticket OR in_burst
