WITH named AS (SELECT name FROM bill_items WHERE name IS NOT NULL),
counts AS (SELECT name, count(*) AS lines FROM named GROUP BY name)
SELECT name, CAST(lines AS DOUBLE) AS lines_estimate FROM counts
WHERE lines >= 0.001 * (SELECT count(*) FROM named)
