WITH dated AS (
    SELECT *, CASE WHEN day_no BETWEEN 1 AND 2243 THEN (day_no - 1) * 30 // 2243 END AS bin
    FROM ratings
), training AS (
    SELECT * FROM dated WHERE idx BETWEEN 1 AND 3 AND rating BETWEEN 1 AND 5 AND bin IS NOT NULL
), targets AS (
    SELECT idx, bin IS NOT NULL AS good_day,
        user_id IN (SELECT user_id FROM training) AS has_user,
        movie_id IN (SELECT movie_id FROM training) AS has_movie,
        EXISTS (FROM training t WHERE t.user_id = r.user_id AND t.day_no = r.day_no) AS has_day,
        EXISTS (FROM training t WHERE t.movie_id = r.movie_id AND t.bin = r.bin) AS has_bin
    FROM dated r WHERE idx IN (4, 5)
)
SELECT idx, count(*) AS n_rows,
    count(*) FILTER (NOT has_user) AS n_new_user,
    count(*) FILTER (NOT has_movie) AS n_new_movie,
    count(*) FILTER (NOT good_day) AS n_bad_day,
    count(*) FILTER (good_day AND NOT has_day) AS n_new_user_day,
    count(*) FILTER (good_day AND NOT has_bin) AS n_new_movie_bin
FROM targets
GROUP BY idx
