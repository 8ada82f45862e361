SELECT store_id, date, total,
    sum(total) OVER (PARTITION BY store_id ORDER BY date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM daily_rows
