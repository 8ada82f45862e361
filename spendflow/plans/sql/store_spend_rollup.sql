SELECT store_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
    sum(total) AS spend, count(*) AS days
FROM daily_rows GROUP BY ROLLUP (store_id, year(date), month(date))
