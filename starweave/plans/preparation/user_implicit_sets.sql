WITH histories AS (
    SELECT user_id, count(*) AS n,
        list(movie_id ORDER BY movie_id, row_id) AS movie_ids,
        list(day_no ORDER BY movie_id, row_id) AS day_nos,
        list(rating ORDER BY movie_id, row_id) AS rating_values
    FROM ratings WHERE idx BETWEEN 1 AND 3 AND rating BETWEEN 1 AND 5
    GROUP BY user_id
)
SELECT user_id, coalesce(n, 0) AS n_ratings, coalesce(movie_ids, []) AS movie_ids,
    coalesce(day_nos, []) AS day_nos, coalesce(rating_values, []) AS rating_values,
    coalesce(1 / sqrt(n), 0) AS implicit_norm
FROM (SELECT DISTINCT user_id FROM ratings) LEFT JOIN histories USING (user_id)
