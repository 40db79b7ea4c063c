SELECT idx, 'mu' AS row_order,
    (row_number() OVER (PARTITION BY idx ORDER BY movie_id, user_id, row_id))::INTEGER AS place,
    row_id, user_id, movie_id, day_no, rating
FROM ratings QUALIFY place <= 10
UNION ALL
SELECT idx, 'um' AS row_order,
    (row_number() OVER (PARTITION BY idx ORDER BY user_id, movie_id, row_id))::INTEGER AS place,
    row_id, user_id, movie_id, day_no, rating
FROM ratings QUALIFY place <= 10
