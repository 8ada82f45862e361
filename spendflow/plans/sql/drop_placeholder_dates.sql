SELECT * FROM bills WHERE date IS NOT NULL AND strpos(date, 'undefined') = 0 AND strpos(date, 'null') = 0
