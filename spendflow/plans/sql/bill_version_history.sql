WITH versions AS (
    SELECT * FROM bill_archive
    QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY extract_timestamp DESC) = 1
)
SELECT id, store_id, bill_path, type, date, issuer, items, price, discount_price, service_price, transport_price,
    vat_price, total_price, is_analyzed, created_at, updated_at, deleted_at, extract_timestamp,
    CAST(row_number() OVER w AS INTEGER) AS version, lead(updated_at) OVER w AS valid_to,
    CASE WHEN row_number() OVER w = 1 THEN [] ELSE list_filter([
        CASE WHEN lag(store_id) OVER w IS DISTINCT FROM store_id THEN 'store_id' END,
        CASE WHEN lag(bill_path) OVER w IS DISTINCT FROM bill_path THEN 'bill_path' END,
        CASE WHEN lag(type) OVER w IS DISTINCT FROM type THEN 'type' END,
        CASE WHEN lag(date) OVER w IS DISTINCT FROM date THEN 'date' END,
        CASE WHEN lag(issuer) OVER w <> issuer THEN 'issuer' END,
        CASE WHEN lag(items) OVER w IS DISTINCT FROM items THEN 'items' END,
        CASE WHEN lag(price) OVER w IS DISTINCT FROM price THEN 'price' END,
        CASE WHEN lag(discount_price) OVER w IS DISTINCT FROM discount_price THEN 'discount_price' END,
        CASE WHEN lag(service_price) OVER w IS DISTINCT FROM service_price THEN 'service_price' END,
        CASE WHEN lag(transport_price) OVER w IS DISTINCT FROM transport_price THEN 'transport_price' END,
        CASE WHEN lag(vat_price) OVER w IS DISTINCT FROM vat_price THEN 'vat_price' END,
        CASE WHEN lag(total_price) OVER w IS DISTINCT FROM total_price THEN 'total_price' END,
        CASE WHEN lag(is_analyzed) OVER w IS DISTINCT FROM is_analyzed THEN 'is_analyzed' END,
        CASE WHEN lag(created_at) OVER w IS DISTINCT FROM created_at THEN 'created_at' END,
        CASE WHEN lag(deleted_at) OVER w IS DISTINCT FROM deleted_at THEN 'deleted_at' END
    ], lambda x: x IS NOT NULL) END AS changed
FROM versions WINDOW w AS (PARTITION BY id ORDER BY updated_at)
