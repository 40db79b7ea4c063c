WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY movie_id, row_id) - 1 AS place
    FROM ratings WHERE idx BETWEEN 1 AND 3 AND rating BETWEEN 1 AND 5
)
SELECT user_id, place // 256 AS page_no, list(movie_id ORDER BY place) AS movie_ids,
    list(day_no ORDER BY place) AS day_nos, list(rating ORDER BY place) AS rating_values
FROM numbered
GROUP BY user_id, page_no
