SELECT row_id, user_id, movie_id, day_no, rating, idx,
    CASE WHEN day_no BETWEEN 1 AND 2243 THEN least(29, (day_no - 1) * 30 // 2242) ELSE -1 END
        AS time_bin
FROM ratings
