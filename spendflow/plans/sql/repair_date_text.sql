-- Thai month names and Buddhist-era years rewritten in three-part date text.
SELECT id, date AS date_text,
    CASE WHEN len(string_split(date, '-')) = 3 THEN
        split_part(date, '-', 1) || '-' ||
        CASE split_part(date, '-', 2)
            WHEN 'มกราคม' THEN '1' WHEN 'กุมภาพันธ์' THEN '2' WHEN 'มีนาคม' THEN '3' WHEN 'เมษายน' THEN '4'
            WHEN 'พฤษภาคม' THEN '5' WHEN 'มิถุนายน' THEN '6' WHEN 'กรกฎาคม' THEN '7' WHEN 'กรกฏาคม' THEN '7'
            WHEN 'สิงหาคม' THEN '8' WHEN 'กันยายน' THEN '9' WHEN 'ตุลาคม' THEN '10' WHEN 'พฤศจิกายน' THEN '11'
            WHEN 'ธันวาคม' THEN '12' ELSE split_part(date, '-', 2) END || '-' ||
        CASE WHEN regexp_full_match(split_part(date, '-', 3), '[0-9]{4}') AND CAST(split_part(date, '-', 3) AS INTEGER) >= 2400
             THEN CAST(CAST(split_part(date, '-', 3) AS INTEGER) - 543 AS VARCHAR) ELSE split_part(date, '-', 3) END
    ELSE date END AS repaired
FROM bills
WHERE date IS NOT NULL AND strpos(date, 'undefined') = 0 AND strpos(date, 'null') = 0
