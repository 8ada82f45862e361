SELECT b.id, b.store_id, b.updated_at
FROM bills b, (SELECT max(updated_at) AS mark FROM record_items) m
WHERE b.is_analyzed = 1 AND b.bill_path IS NOT NULL AND b.deleted_at IS NULL AND b.updated_at = m.mark
  AND NOT EXISTS (SELECT 1 FROM record_items r WHERE r.bill_id = b.id)
