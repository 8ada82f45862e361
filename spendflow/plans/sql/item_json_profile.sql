WITH shaped AS (
    SELECT items,
        CASE
            WHEN items IS NULL THEN 'null'
            WHEN trim(items, E' \t\n\r') = 'null' THEN 'json_null'
            WHEN NOT json_valid(items) THEN 'unreadable'
            WHEN json_type(items::JSON) = 'OBJECT' THEN 'object'
            WHEN json_type(items::JSON) <> 'ARRAY' THEN 'unreadable'
            WHEN json_array_length(items::JSON) = 0 THEN 'empty'
            WHEN list_bool_and(list_transform(from_json(items, '["JSON"]'), lambda x: coalesce(json_type(x) = 'OBJECT', false))) THEN 'array'
            ELSE 'unreadable'
        END AS shape
    FROM bills
)
SELECT shape, count(*) AS bills,
    sum(CASE shape WHEN 'array' THEN json_array_length(items::JSON) WHEN 'object' THEN 1 ELSE 0 END) AS objects
FROM shaped GROUP BY shape
