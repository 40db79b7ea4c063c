WITH training AS (
    SELECT * FROM ratings WHERE idx = 1 AND rating BETWEEN 1 AND 5
), predicted AS (
    SELECT idx, rating, unnest(['global_mean', 'movie_mean', 'user_mean']) AS predictor,
        unnest([mean, coalesce(by_movie, mean), coalesce(by_user, mean)]) AS pred
    FROM ratings
    LEFT JOIN (SELECT user_id, avg(rating) AS by_user FROM training GROUP BY 1) USING (user_id)
    LEFT JOIN (SELECT movie_id, avg(rating) AS by_movie FROM training GROUP BY 1) USING (movie_id),
    (SELECT avg(rating) AS mean FROM training)
    WHERE idx BETWEEN 1 AND 4 AND rating BETWEEN 1 AND 5
)
SELECT predictor, idx, count(*) AS n_ratings, avg((pred - rating) ^ 2) AS mse, sqrt(mse) AS rmse
FROM predicted
GROUP BY predictor, idx
