SELECT store_id, count(*) AS bills, count(*) FILTER (WHERE updated_at > created_at) AS edited,
    median((epoch_us(updated_at) - epoch_us(created_at)) / 3600000000.0) FILTER (WHERE updated_at > created_at) AS median_hours
FROM bills WHERE updated_at IS NOT NULL AND deleted_at IS NULL
GROUP BY store_id
