WITH training AS (
    SELECT * FROM ratings
    WHERE idx BETWEEN 1 AND 3 AND rating BETWEEN 1 AND 5 AND day_no BETWEEN 1 AND 2243
), effects(effect) AS (
    VALUES ('none'), ('user_day'), ('user_bin'), ('movie_bin'), ('weekday'), ('season')
), residuals AS (
    SELECT effect, idx,
        rating - (coalesce(by_movie, mean) + coalesce(by_user, mean) - mean) AS residual,
        CASE effect
            WHEN 'user_day' THEN [user_id, day_no]
            WHEN 'user_bin' THEN [user_id, (day_no - 1) * 30 // 2243]
            WHEN 'movie_bin' THEN [movie_id, (day_no - 1) * 30 // 2243]
            WHEN 'weekday' THEN [day_no % 7]
            WHEN 'season' THEN [day_no % 365 * 12 // 365]
        END AS cell
    FROM effects, ratings
    LEFT JOIN (SELECT user_id, avg(rating) AS by_user FROM training GROUP BY 1) USING (user_id)
    LEFT JOIN (SELECT movie_id, avg(rating) AS by_movie FROM training GROUP BY 1) USING (movie_id),
    (SELECT avg(rating) AS mean FROM training)
    WHERE idx BETWEEN 1 AND 4 AND rating BETWEEN 1 AND 5 AND day_no BETWEEN 1 AND 2243
), corrections AS (
    SELECT effect, cell, sum(residual) / (count(*) + 5) AS correction
    FROM residuals WHERE idx < 4 GROUP BY effect, cell
)
SELECT effect, count(idx) AS n_ratings, sqrt(avg((residual - coalesce(correction, 0)) ^ 2)) AS rmse
FROM effects
LEFT JOIN (FROM residuals WHERE idx = 4) USING (effect)
LEFT JOIN corrections USING (effect, cell)
GROUP BY effect
