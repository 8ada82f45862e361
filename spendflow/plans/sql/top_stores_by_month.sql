WITH monthly AS (
    SELECT CAST(date_trunc('month', date) AS DATE) AS month, store_id, sum(total) AS spend FROM daily_rows GROUP BY 1, 2
)
SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY spend DESC, store_id) AS INTEGER) AS rank, store_id, spend
FROM monthly
QUALIFY row_number() OVER (PARTITION BY month ORDER BY spend DESC, store_id) <= 10
