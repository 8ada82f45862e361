WITH items AS (
    SELECT store_id, date,
        sum(total) FILTER (WHERE type IN ('inventory', 'material', 'invesment', 'equipment', 'operation', 'rent',
                                          'employee', 'utilities', 'personal', 'none')) AS items_total
    FROM (SELECT DISTINCT * FROM record_items)
    WHERE issuer IS NOT NULL AND issuer <> 'unknown' AND date IS NOT NULL
    GROUP BY store_id, date
),
daily AS (
    SELECT store_id, date, sum(total) AS daily_total FROM (SELECT DISTINCT * FROM outcome_daily) GROUP BY store_id, date
)
SELECT coalesce(i.store_id, d.store_id) AS store_id, coalesce(i.date, d.date) AS date,
    coalesce(i.items_total, CASE WHEN i.store_id IS NOT NULL THEN 0.0 END) AS items_total, d.daily_total,
    coalesce(i.items_total, CASE WHEN i.store_id IS NOT NULL THEN 0.0 END) - d.daily_total AS diff
FROM items i FULL OUTER JOIN daily d ON i.store_id = d.store_id AND i.date = d.date
WHERE (i.store_id IS NULL) <> (d.store_id IS NULL)
   OR abs(coalesce(i.items_total, 0.0) - d.daily_total) > 0.01
