WITH training AS (
    SELECT * FROM ratings
    WHERE idx BETWEEN 1 AND 3 AND rating BETWEEN 1 AND 5 AND day_no BETWEEN 1 AND 2243
), targets AS (
    SELECT row_id, user_id, movie_id, idx, if(day_no BETWEEN 1 AND 2243, day_no, NULL) AS day,
        day - coalesce(mean_day, 0) AS d, sign(d) * pow(abs(d), 0.4) AS dev,
        (day - 1) * 30 // 2243 + 1 AS slot
    FROM ratings
    LEFT JOIN (SELECT user_id, avg(day_no) AS mean_day FROM training GROUP BY 1) USING (user_id)
    WHERE idx IN (4, 5)
), days AS (
    SELECT user_id, entry.day_no AS day, sum(entry.bias) FILTER (isfinite(entry.bias)) AS day_bias
    FROM (SELECT user_id, unnest(day_biases) AS entry FROM user_params)
    GROUP BY 1, 2
), biased AS (
    SELECT targets.*,
        if(isfinite(u.bias), u.bias, 0) + if(isfinite(drift), drift, 0) * dev
            + coalesce(day_bias, 0) AS user_term,
        CASE WHEN day IS NOT NULL THEN if(isfinite(m.bias), m.bias, 0)
            + if(isfinite(bin_biases[slot]), bin_biases[slot], 0) END AS movie_term
    FROM targets
    LEFT JOIN days USING (user_id, day)
    LEFT JOIN user_params u USING (user_id)
    LEFT JOIN movie_params m USING (movie_id)
)
SELECT row_id, idx, user_term, movie_term,
    (SELECT avg(rating) FROM training) + user_term + movie_term AS pred
FROM biased
