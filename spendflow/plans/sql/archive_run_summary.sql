SELECT run_id, count(*) AS rows, count(DISTINCT id) AS bills,
    min(updated_at) AS first_update, max(updated_at) AS last_update,
    min(extract_timestamp) AS extracted_from, max(extract_timestamp) AS extracted_to,
    count(*) FILTER (WHERE issuer IS NULL) AS issuer_nulls
FROM bill_archive GROUP BY run_id
