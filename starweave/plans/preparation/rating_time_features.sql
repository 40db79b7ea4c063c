WITH training AS (
    SELECT * FROM ratings
    WHERE idx BETWEEN 1 AND 3 AND rating BETWEEN 1 AND 5 AND day_no BETWEEN 1 AND 2243
), days AS (
    SELECT row_id, coalesce(mean_day, 0) AS mean_day,
        if(day_no BETWEEN 1 AND 2243, day_no, NULL) AS day_no
    FROM ratings
    LEFT JOIN (SELECT user_id, avg(day_no) AS mean_day FROM training GROUP BY 1) USING (user_id)
)
SELECT row_id, mean_day, (day_no - 1) * 30 // 2243 AS time_bin,
    sign(day_no - mean_day) * pow(abs(day_no - mean_day), 0.4) AS dev
FROM days
