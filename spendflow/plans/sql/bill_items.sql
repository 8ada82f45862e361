-- Lines of the loadable bills, written straight from the rules: every
-- column except the run-time stamps extract_timestamp and transform_timestamp.
WITH kept AS (
    SELECT *
    FROM bills
    WHERE is_analyzed = 1 AND bill_path IS NOT NULL AND deleted_at IS NULL
      AND updated_at IS NOT NULL AND date IS NOT NULL
      AND strpos(date, 'undefined') = 0 AND strpos(date, 'null') = 0
),
dated AS (
    SELECT *,
        regexp_extract(date, '^([0-9]{1,2})-([0-9]{1,2}|มกราคม|กุมภาพันธ์|มีนาคม|เมษายน|พฤษภาคม|มิถุนายน|กรกฎาคม|กรกฏาคม|สิงหาคม|กันยายน|ตุลาคม|พฤศจิกายน|ธันวาคม)-([0-9]{4})$', ['d', 'm', 'y']) AS parts
    FROM kept
),
parsed AS (
    SELECT *,
        CASE WHEN parts.d <> '' THEN
            CAST(try_strptime(printf('%04d-%02d-%02d',
                CASE WHEN TRY_CAST(parts.y AS INTEGER) >= 2400 THEN TRY_CAST(parts.y AS INTEGER) - 543 ELSE TRY_CAST(parts.y AS INTEGER) END,
                CASE parts.m
                    WHEN 'มกราคม' THEN 1 WHEN 'กุมภาพันธ์' THEN 2 WHEN 'มีนาคม' THEN 3 WHEN 'เมษายน' THEN 4
                    WHEN 'พฤษภาคม' THEN 5 WHEN 'มิถุนายน' THEN 6 WHEN 'กรกฎาคม' THEN 7 WHEN 'กรกฏาคม' THEN 7
                    WHEN 'สิงหาคม' THEN 8 WHEN 'กันยายน' THEN 9 WHEN 'ตุลาคม' THEN 10 WHEN 'พฤศจิกายน' THEN 11
                    WHEN 'ธันวาคม' THEN 12 ELSE TRY_CAST(parts.m AS INTEGER) END,
                TRY_CAST(parts.d AS INTEGER)), '%Y-%m-%d') AS DATE)
        END AS bill_date,
        CASE
            WHEN items IS NULL OR NOT json_valid(items) THEN 'unreadable'
            WHEN json_type(items::JSON) = 'OBJECT' THEN 'object'
            WHEN json_type(items::JSON) <> 'ARRAY' THEN 'unreadable'
            WHEN json_array_length(items::JSON) = 0 THEN 'empty'
            WHEN list_bool_and(list_transform(from_json(items, '["JSON"]'), lambda x: coalesce(json_type(x) = 'OBJECT', false))) THEN 'array'
            ELSE 'unreadable'
        END AS kind
    FROM dated
),
elements AS (
    SELECT p.*, e.elem
    FROM parsed p, LATERAL (SELECT unnest(from_json(p.items, '["JSON"]')) AS elem) e
    WHERE p.kind = 'array'
    UNION ALL
    SELECT p.*, p.items::JSON AS elem FROM parsed p WHERE p.kind = 'object'
),
numbers AS (
    SELECT *,
        CASE WHEN regexp_full_match(trim(elem->>'amount'), '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(elem->>'amount') AS DOUBLE) END AS n_amount,
        CASE WHEN regexp_full_match(trim(elem->>'price'), '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(elem->>'price') AS DOUBLE) END AS n_price,
        CASE WHEN regexp_full_match(trim(elem->>'total'), '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(elem->>'total') AS DOUBLE) END AS n_total
    FROM elements
),
all_lines AS (
    SELECT id, store_id, bill_date, issuer, updated_at,
        coalesce(elem->>'name', '') AS name,
        coalesce(n_amount, 1.0) AS amount,
        coalesce(elem->>'unit', '') AS unit,
        coalesce(n_price, 0.0) AS price,
        coalesce(n_total, n_price, 0.0) AS total,
        CASE elem->>'type'
            WHEN 'วัตถุดิบ' THEN 'inventory' WHEN 'วัตถุดิบทางตรง' THEN 'inventory' WHEN 'วัตถุดิบทางอ้อม' THEN 'inventory'
            WHEN 'ทางตรง' THEN 'inventory' WHEN 'ทางอ้อม' THEN 'inventory'
            WHEN 'อุปกรณ์' THEN 'equipment' WHEN 'อุปกรณ์ใช้งาน' THEN 'equipment'
            WHEN 'วัสดุ' THEN 'material' WHEN 'วัสดุใช้งาน' THEN 'material'
            WHEN 'สาธารณูปโภค' THEN 'utilities' WHEN 'บริหาร' THEN 'operation' WHEN 'ส่วนตัว' THEN 'personal'
            WHEN 'ค่าเช่า' THEN 'rent' WHEN 'ค่าตอบแทนพนักงาน' THEN 'employee'
            ELSE 'none' END AS type
    FROM numbers
    UNION ALL
    SELECT id, store_id, bill_date, issuer, updated_at, issuer, 1.0, '', 0.0, coalesce(total_price, 0.0), 'none'
    FROM parsed WHERE kind = 'empty'
    UNION ALL
    SELECT id, store_id, bill_date, issuer, updated_at, '', 1.0, '', 0.0, 0.0, 'none'
    FROM parsed WHERE kind = 'unreadable'
)
SELECT id AS bill_id, coalesce(store_id, 0) AS store_id, bill_date AS date, issuer, name,
       amount, unit, price, total, type, updated_at
FROM all_lines
