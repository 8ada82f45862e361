SELECT max(updated_at) AS mark FROM record_items
