SELECT * FROM bills WHERE is_analyzed = 1 AND bill_path IS NOT NULL AND deleted_at IS NULL
