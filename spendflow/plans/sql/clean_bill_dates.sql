SELECT b.id, b.date AS date_text, d.bill_date
FROM bills b JOIN bill_dates d USING (id)
WHERE b.date IS NOT NULL AND strpos(b.date, 'undefined') = 0 AND strpos(b.date, 'null') = 0
