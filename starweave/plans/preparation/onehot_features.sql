WITH size AS (
    SELECT coalesce(max(user_id), 0) AS users, coalesce(max(movie_id), 0) AS movies
    FROM ratings WHERE idx = 1
)
SELECT row_id, users + movies AS n_slots,
    if(user_id BETWEEN 1 AND users, [user_id - 1], [])
        || if(movie_id BETWEEN 1 AND movies, [users + movie_id - 1], []) AS slots
FROM ratings, size
