WITH bought AS (
    SELECT store_id, name, unit, CAST(date_trunc('month', date) AS DATE) AS month, amount, price * amount AS paid,
        lower(regexp_replace(regexp_replace(issuer, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS supplier
    FROM bill_items
    WHERE issuer IS NOT NULL AND issuer <> 'unknown' AND date IS NOT NULL AND name <> '' AND price > 0 AND amount > 0
), offers AS (
    SELECT name, unit, month, supplier, sum(paid) / sum(amount) AS price FROM bought
    WHERE supplier NOT IN ('', 'unknown') GROUP BY ALL
), lowest AS (SELECT name, unit, month, min(price) AS cheapest_price FROM offers GROUP BY ALL),
cheapest AS (
    SELECT name, unit, month, cheapest_price, min(supplier) AS cheapest_supplier
    FROM offers JOIN lowest USING (name, unit, month) WHERE price < cheapest_price + 0.0001 GROUP BY ALL
), stores AS (
    SELECT store_id, name, unit, month, sum(amount) AS quantity, sum(paid) AS paid FROM bought GROUP BY ALL
)
SELECT *, paid - quantity * cheapest_price AS saving FROM stores JOIN cheapest USING (name, unit, month)
WHERE paid - quantity * cheapest_price > 0.01
