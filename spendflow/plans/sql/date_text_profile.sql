WITH classed AS (
    SELECT b.id, d.bill_date,
        CASE
            WHEN b.date IS NULL THEN 'missing'
            WHEN strpos(b.date, 'undefined') > 0 OR strpos(b.date, 'null') > 0 THEN 'placeholder'
            WHEN len(string_split(b.date, '-')) = 3 AND split_part(b.date, '-', 2) IN ('มกราคม', 'กุมภาพันธ์', 'มีนาคม', 'เมษายน',
                'พฤษภาคม', 'มิถุนายน', 'กรกฎาคม', 'กรกฏาคม', 'สิงหาคม', 'กันยายน', 'ตุลาคม', 'พฤศจิกายน', 'ธันวาคม') THEN 'thai_month'
            WHEN len(string_split(b.date, '-')) = 3 AND regexp_full_match(split_part(b.date, '-', 3), '[0-9]{4}')
                AND CAST(split_part(b.date, '-', 3) AS INTEGER) >= 2400 THEN 'buddhist'
            WHEN len(string_split(b.date, '-')) = 3 AND regexp_full_match(split_part(b.date, '-', 3), '[0-9]{4}') THEN 'gregorian'
            ELSE 'other'
        END AS class
    FROM bills b JOIN bill_dates d USING (id)
)
SELECT class, count(*) AS bills,
    count(*) FILTER (WHERE bill_date IS NOT NULL AND class NOT IN ('missing', 'placeholder')) AS parsed,
    count(*) - count(*) FILTER (WHERE bill_date IS NOT NULL AND class NOT IN ('missing', 'placeholder')) AS unparsed
FROM classed GROUP BY class
