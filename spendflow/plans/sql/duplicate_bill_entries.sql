SELECT min(id) AS first_id, list_sort(list(id)) AS ids, count(*) AS copies
FROM bills WHERE deleted_at IS NULL
GROUP BY store_id, date, issuer, items, total_price
HAVING count(*) >= 2
