-- Item objects of readable item lists (array elements, or the one object), counted per type label.
WITH readable AS (
    SELECT items FROM bills
    WHERE json_valid(items) AND (json_type(items::JSON) = 'OBJECT' OR (json_type(items::JSON) = 'ARRAY'
        AND list_bool_and(list_transform(from_json(items, '["JSON"]'), lambda x: coalesce(json_type(x) = 'OBJECT', false)))))
),
objects AS (
    SELECT unnest(from_json(items, '["JSON"]')) AS o FROM readable WHERE json_type(items::JSON) = 'ARRAY'
    UNION ALL
    SELECT items::JSON FROM readable WHERE json_type(items::JSON) = 'OBJECT'
)
SELECT o->>'type' AS label,
    CASE o->>'type'
        WHEN 'วัตถุดิบ' THEN 'inventory' WHEN 'วัตถุดิบทางตรง' THEN 'inventory' WHEN 'วัตถุดิบทางอ้อม' THEN 'inventory'
        WHEN 'ทางตรง' THEN 'inventory' WHEN 'ทางอ้อม' THEN 'inventory'
        WHEN 'อุปกรณ์' THEN 'equipment' WHEN 'อุปกรณ์ใช้งาน' THEN 'equipment'
        WHEN 'วัสดุ' THEN 'material' WHEN 'วัสดุใช้งาน' THEN 'material'
        WHEN 'สาธารณูปโภค' THEN 'utilities' WHEN 'บริหาร' THEN 'operation' WHEN 'ส่วนตัว' THEN 'personal'
        WHEN 'ค่าเช่า' THEN 'rent' WHEN 'ค่าตอบแทนพนักงาน' THEN 'employee'
        ELSE 'none' END AS category,
    count(*) AS objects
FROM objects GROUP BY 1, 2
