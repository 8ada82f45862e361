SELECT store_id, CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month, count(*) AS bills,
    sum(price) AS price, sum(discount_price) AS discount_price, sum(service_price) AS service_price,
    sum(transport_price) AS transport_price, sum(vat_price) AS vat_price, sum(total_price) AS total_price
FROM bills WHERE is_analyzed = 1 AND bill_path IS NOT NULL AND deleted_at IS NULL
GROUP BY 1, 2
