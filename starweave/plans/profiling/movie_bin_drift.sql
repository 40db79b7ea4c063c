WITH training AS (
    SELECT * FROM ratings
    WHERE idx BETWEEN 1 AND 3 AND rating BETWEEN 1 AND 5 AND day_no BETWEEN 1 AND 2243
)
SELECT movie_id, (day_no - 1) * 30 // 2243 AS time_bin, count(*) AS n_ratings,
    avg(rating) AS mean_rating, avg(rating - by_movie) AS bin_offset
FROM training
JOIN (SELECT movie_id, avg(rating) AS by_movie FROM training GROUP BY 1) USING (movie_id)
GROUP BY movie_id, time_bin
