WITH spelled AS (
    SELECT issuer, count(*) AS bills,
        lower(regexp_replace(regexp_replace(issuer, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS form
    FROM bills WHERE issuer IS NOT NULL GROUP BY issuer
)
SELECT form, list_sort(list(issuer)) AS spellings, sum(bills) AS bills
FROM spelled GROUP BY form HAVING count(*) >= 2
