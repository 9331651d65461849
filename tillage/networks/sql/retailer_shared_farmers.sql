WITH sized AS (SELECT *, count(*) OVER (PARTITION BY account) AS farmers FROM links)
SELECT a.account AS retailer_a, b.account AS retailer_b, a.farmers AS farmers_a, b.farmers AS farmers_b,
       count(*) AS shared_farmers, count(*) / (a.farmers + b.farmers - count(*)) AS overlap
FROM sized a JOIN sized b ON a.farmer = b.farmer AND a.account < b.account
GROUP BY 1, 2, 3, 4 HAVING shared_farmers >= 2 AND overlap >= 0.1
