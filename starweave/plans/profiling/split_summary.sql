WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY idx, user_id) AS user_rows,
        count(*) OVER (PARTITION BY idx, movie_id) AS movie_rows
    FROM ratings
)
SELECT idx, count(*) AS n_rows, count(*) FILTER (rating BETWEEN 1 AND 5) AS n_rated,
    avg(rating) FILTER (rating BETWEEN 1 AND 5) AS mean_rating,
    count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
    max(user_id) AS max_user_id, max(movie_id) AS max_movie_id,
    min(day_no) AS first_day, max(day_no) AS last_day,
    max(user_rows) AS max_user_rows, max(movie_rows) AS max_movie_rows
FROM counted
GROUP BY idx
