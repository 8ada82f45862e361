SELECT store_id, issuer, count(DISTINCT bill_id) AS bills, count(*) AS lines, sum(total) AS spend
FROM bill_items WHERE issuer IS NOT NULL AND issuer <> 'unknown' AND date IS NOT NULL
GROUP BY store_id, issuer
