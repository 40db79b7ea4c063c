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
), offsets AS (
    SELECT user_id, movie_id AS neighbour_id,
        rating - avg(rating) OVER (PARTITION BY movie_id) AS above_mean
    FROM training
), unclipped AS (
    SELECT row_id, idx, count(above_mean)::INTEGER AS n_used,
        coalesce(by_movie, (SELECT avg(rating) FROM training)) + coalesce(
            sum(similarity * above_mean) / sum(similarity) FILTER (above_mean IS NOT NULL), 0
        ) AS pred
    FROM ratings
    LEFT JOIN (SELECT movie_id, avg(rating) AS by_movie FROM training GROUP BY 1) USING (movie_id)
    LEFT JOIN neighbours USING (movie_id)
    LEFT JOIN offsets USING (user_id, neighbour_id)
    WHERE idx IN (4, 5)
    GROUP BY row_id, idx, by_movie
)
SELECT row_id, idx, n_used, CASE WHEN pred < 1 THEN 1 WHEN pred > 5 THEN 5 ELSE pred END AS pred
FROM unclipped
