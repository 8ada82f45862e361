WITH counted AS (
    SELECT type, name, count(*) AS lines, sum(total) AS spend FROM bill_items WHERE name IS NOT NULL GROUP BY type, name
)
SELECT type, CAST(row_number() OVER (PARTITION BY type ORDER BY lines DESC, spend DESC, name) AS INTEGER) AS rank,
    name, lines, spend
FROM counted
QUALIFY row_number() OVER (PARTITION BY type ORDER BY lines DESC, spend DESC, name) <= 5
