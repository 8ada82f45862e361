SELECT store_id, date,
    sum(total) OVER w AS week_total, CAST(count(*) OVER w AS INTEGER) AS active_days
FROM daily_rows
WINDOW w AS (PARTITION BY store_id ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
