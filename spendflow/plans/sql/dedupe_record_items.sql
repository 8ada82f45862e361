SELECT DISTINCT * FROM record_items
