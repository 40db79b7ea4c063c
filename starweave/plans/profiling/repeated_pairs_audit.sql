SELECT user_id, movie_id, count(*) AS n_rows, count(DISTINCT [day_no, rating]) AS n_versions,
    count(DISTINCT rating) FILTER (rating BETWEEN 1 AND 5) > 1 AS has_conflict,
    bool_or(idx IN (1, 2, 3)) AND bool_or(idx IN (4, 5)) AS crosses_split
FROM ratings
GROUP BY user_id, movie_id
HAVING count(*) > 1
