-- Receipt day of every bill, parsed from its date text (NULL when not a valid day).
SELECT id,
    CASE WHEN regexp_full_match(date, '([0-9]{1,2})-([0-9]{1,2}|มกราคม|กุมภาพันธ์|มีนาคม|เมษายน|พฤษภาคม|มิถุนายน|กรกฎาคม|กรกฏาคม|สิงหาคม|กันยายน|ตุลาคม|พฤศจิกายน|ธันวาคม)-([0-9]{4})') THEN
        CAST(try_strptime(printf('%04d-%02d-%02d',
            CASE WHEN TRY_CAST(split_part(date, '-', 3) AS INTEGER) >= 2400 THEN TRY_CAST(split_part(date, '-', 3) AS INTEGER) - 543
                 ELSE TRY_CAST(split_part(date, '-', 3) AS INTEGER) END,
            CASE split_part(date, '-', 2)
                WHEN 'มกราคม' THEN 1 WHEN 'กุมภาพันธ์' THEN 2 WHEN 'มีนาคม' THEN 3 WHEN 'เมษายน' THEN 4
                WHEN 'พฤษภาคม' THEN 5 WHEN 'มิถุนายน' THEN 6 WHEN 'กรกฎาคม' THEN 7 WHEN 'กรกฏาคม' THEN 7
                WHEN 'สิงหาคม' THEN 8 WHEN 'กันยายน' THEN 9 WHEN 'ตุลาคม' THEN 10 WHEN 'พฤศจิกายน' THEN 11
                WHEN 'ธันวาคม' THEN 12 ELSE TRY_CAST(split_part(date, '-', 2) AS INTEGER) END,
            TRY_CAST(split_part(date, '-', 1) AS INTEGER)), '%Y-%m-%d') AS DATE)
    END AS bill_date
FROM bills
