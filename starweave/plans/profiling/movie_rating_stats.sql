WITH training AS (
    SELECT * FROM ratings WHERE idx = 1 AND rating BETWEEN 1 AND 5
)
SELECT movie_id, count(row_id) AS n_ratings, count(DISTINCT user_id) AS n_users,
    avg(rating) AS mean_rating
FROM (SELECT DISTINCT movie_id FROM ratings) LEFT JOIN training USING (movie_id)
GROUP BY movie_id
