SELECT name, unit, count(*) AS lines, min(price) AS min_price, max(price) AS max_price, median(price) AS median_price
FROM bill_items WHERE price > 0 GROUP BY name, unit
