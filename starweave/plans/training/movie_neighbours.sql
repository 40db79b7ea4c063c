WITH training AS (
    SELECT user_id, movie_id, arg_max(rating, row_id) AS rating
    FROM ratings WHERE idx BETWEEN 1 AND 3 AND rating BETWEEN 1 AND 5
    GROUP BY user_id, movie_id
), pairs AS (
    SELECT a.movie_id, b.movie_id AS neighbour_id, count(*) AS n_common,
        round(corr(a.rating, b.rating) * count(*) / (count(*) + 100), 9) AS similarity
    FROM training a JOIN training b ON a.user_id = b.user_id AND a.movie_id != b.movie_id
    GROUP BY a.movie_id, b.movie_id
    HAVING min(a.rating) < max(a.rating) AND min(b.rating) < max(b.rating)
), neighbours AS (
    SELECT *,
        row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, neighbour_id) AS place
    FROM pairs WHERE similarity > 0
    QUALIFY place <= 20
)
SELECT movie_id, place::INTEGER AS place, neighbour_id, n_common, similarity
FROM neighbours
