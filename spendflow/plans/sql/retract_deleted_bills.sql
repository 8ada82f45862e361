SELECT * FROM record_items r
WHERE NOT EXISTS (SELECT 1 FROM bills b WHERE b.id = r.bill_id AND b.deleted_at IS NOT NULL)
