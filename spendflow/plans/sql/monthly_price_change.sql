WITH goods AS (
    SELECT type, name, unit, CAST(date_trunc('month', date) AS DATE) AS month, sum(amount) AS quantity,
        sum(price * amount) / sum(amount) AS price
    FROM bill_items WHERE date IS NOT NULL AND name <> '' AND price > 0 AND amount > 0
    GROUP BY 1, 2, 3, 4
)
SELECT n.type, n.month, count(*) AS items, sum(o.quantity * n.price) / sum(o.quantity * o.price) AS price_ratio
FROM goods n JOIN goods o ON n.type = o.type AND n.name = o.name AND n.unit = o.unit AND n.month = o.month + INTERVAL 1 MONTH
GROUP BY 1, 2
