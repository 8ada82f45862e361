SELECT * FROM bill_archive
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, extract_timestamp DESC) = 1
