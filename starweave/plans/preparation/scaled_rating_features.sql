SELECT row_id,
    coalesce((user_id - min(user_id) OVER ())
        / nullif(max(user_id) OVER () - min(user_id) OVER (), 0), 0) AS user_scaled,
    coalesce((movie_id - min(movie_id) OVER ())
        / nullif(max(movie_id) OVER () - min(movie_id) OVER (), 0), 0) AS movie_scaled,
    (rating - 1) / 4 AS unit_rating,
    rating - avg(rating) OVER () AS centred_rating
FROM ratings WHERE idx = 1 AND rating BETWEEN 1 AND 5
