WITH spend AS (
    SELECT CAST(date_trunc('month', i.date) AS DATE) AS month,
        CAST(date_diff('month', i.date, b.created_at::TIMESTAMP::DATE) AS INTEGER) AS months_late, sum(i.total) AS spend
    FROM bill_items i JOIN bills b ON i.bill_id = b.id
    WHERE i.issuer IS NOT NULL AND i.issuer <> 'unknown' AND i.date IS NOT NULL GROUP BY 1, 2
)
SELECT month, months_late, spend, CASE WHEN sum(spend) OVER m <> 0 THEN
    sum(spend) OVER (PARTITION BY month ORDER BY months_late) / sum(spend) OVER m END AS share_so_far
FROM spend WINDOW m AS (PARTITION BY month)
