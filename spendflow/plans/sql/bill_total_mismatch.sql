-- Loadable bills expanded from a list with elements or one object whose line
-- totals differ from the amount due by more than 0.01 (or whose amount due is NULL).
WITH kept AS (
    SELECT * FROM bills
    WHERE is_analyzed = 1 AND bill_path IS NOT NULL AND deleted_at IS NULL AND updated_at IS NOT NULL
      AND date IS NOT NULL AND strpos(date, 'undefined') = 0 AND strpos(date, 'null') = 0
      AND json_valid(items)
      AND (json_type(items::JSON) = 'OBJECT' OR (json_type(items::JSON) = 'ARRAY' AND json_array_length(items::JSON) > 0
           AND list_bool_and(list_transform(from_json(items, '["JSON"]'), lambda x: coalesce(json_type(x) = 'OBJECT', false)))))
),
elements AS (
    SELECT k.id, e.elem FROM kept k, LATERAL (SELECT unnest(from_json(k.items, '["JSON"]')) AS elem) e
    WHERE json_type(k.items::JSON) = 'ARRAY'
    UNION ALL
    SELECT id, items::JSON FROM kept WHERE json_type(items::JSON) = 'OBJECT'
),
totals AS (
    SELECT id, sum(coalesce(
        CASE WHEN regexp_full_match(trim(elem->>'total'), '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(elem->>'total') AS DOUBLE) END,
        CASE WHEN regexp_full_match(trim(elem->>'price'), '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(elem->>'price') AS DOUBLE) END,
        0.0)) AS lines_total
    FROM elements GROUP BY id
)
SELECT k.id AS bill_id, k.store_id, k.total_price, t.lines_total, t.lines_total - k.total_price AS diff
FROM kept k JOIN totals t USING (id)
WHERE k.total_price IS NULL OR abs(t.lines_total - k.total_price) > 0.01
