SELECT b.id, b.store_id, d.bill_date, b.created_at,
    CAST(date_diff('day', d.bill_date, CAST(timezone('UTC', b.created_at) AS DATE)) AS INTEGER) AS days_late
FROM bills b JOIN bill_dates d USING (id)
WHERE b.is_analyzed = 1 AND b.bill_path IS NOT NULL AND b.deleted_at IS NULL AND d.bill_date IS NOT NULL
  AND date_diff('day', d.bill_date, CAST(timezone('UTC', b.created_at) AS DATE)) > 30
