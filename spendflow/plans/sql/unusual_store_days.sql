SELECT store_id, date, total, usual_mean, usual_deviation FROM (
    SELECT store_id, date, total, avg(total) OVER w AS usual_mean, stddev_samp(total) OVER w AS usual_deviation,
        count(*) OVER w AS days
    FROM daily_rows
    WINDOW w AS (PARTITION BY store_id ORDER BY date RANGE BETWEEN INTERVAL 90 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING)
) WHERE days >= 10 AND total > usual_mean + 3 * usual_deviation + 0.01
