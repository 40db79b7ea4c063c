SELECT user_id, movie_id, row_id, day_no, rating
FROM ratings
WHERE idx BETWEEN 1 AND 4 AND rating BETWEEN 1 AND 5 AND day_no BETWEEN 1 AND 2243
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY day_no DESC, row_id DESC) = 1
