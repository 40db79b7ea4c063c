WITH training AS (
    SELECT * FROM ratings
    WHERE idx BETWEEN 1 AND 3 AND rating BETWEEN 1 AND 5 AND day_no BETWEEN 1 AND 2243
)
SELECT 'user' AS side, user_id AS entity_id, count(*) AS n_ratings, avg(rating) AS mean_rating,
    avg(day_no) AS mean_day, max(day_no) AS last_day
FROM training GROUP BY user_id
UNION ALL
SELECT 'movie', movie_id, count(*), avg(rating), avg(day_no), max(day_no)
FROM training GROUP BY movie_id
