SELECT id, reason FROM (
    SELECT b.id,
        CASE
            WHEN b.date IS NULL OR strpos(b.date, 'undefined') > 0 OR strpos(b.date, 'null') > 0 THEN 'placeholder_date'
            WHEN d.bill_date IS NULL THEN 'bad_date'
            WHEN b.items IS NULL OR NOT json_valid(b.items) OR json_type(b.items::JSON) NOT IN ('ARRAY', 'OBJECT')
                OR (json_type(b.items::JSON) = 'ARRAY' AND NOT coalesce(list_bool_and(list_transform(
                    from_json(b.items, '["JSON"]'), lambda x: coalesce(json_type(x) = 'OBJECT', false))), true)) THEN 'bad_items'
            WHEN b.store_id IS NULL THEN 'no_store'
            WHEN b.issuer IS NULL OR b.issuer = 'unknown' THEN 'no_issuer'
        END AS reason
    FROM bills b JOIN bill_dates d USING (id)
    WHERE b.is_analyzed = 1 AND b.bill_path IS NOT NULL AND b.deleted_at IS NULL
) WHERE reason IS NOT NULL
