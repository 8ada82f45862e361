WITH w AS (SELECT min(updated_at) AS lo, max(updated_at) AS hi FROM record_items),
loaded AS (SELECT bill_id, max(updated_at) AS loaded_at FROM record_items GROUP BY bill_id),
src AS (
    SELECT id, updated_at, coalesce(is_analyzed = 1 AND bill_path IS NOT NULL AND deleted_at IS NULL, false) AS ok
    FROM bills
),
joined AS (
    SELECT coalesce(s.id, l.bill_id) AS bill_id, s.updated_at AS source_updated_at, l.loaded_at,
        coalesce(s.ok, false) AND s.updated_at BETWEEN w.lo AND w.hi AS in_window, coalesce(s.ok, false) AS ok
    FROM src s FULL OUTER JOIN loaded l ON s.id = l.bill_id, w
)
SELECT bill_id,
    CASE WHEN in_window AND loaded_at IS NULL THEN 'missing'
         WHEN in_window AND loaded_at < source_updated_at THEN 'stale'
         WHEN loaded_at IS NOT NULL AND NOT ok THEN 'orphan' END AS status,
    source_updated_at, loaded_at
FROM joined
WHERE (in_window AND (loaded_at IS NULL OR loaded_at < source_updated_at)) OR (loaded_at IS NOT NULL AND NOT ok)
