SELECT row_number() OVER (ORDER BY movie_id, user_id, row_id) AS line_no,
    concat_ws('::', user_id, movie_id, rating, day_no) AS line
FROM ratings
WHERE idx BETWEEN 1 AND 3 AND rating BETWEEN 1 AND 5 AND day_no IS NOT NULL
