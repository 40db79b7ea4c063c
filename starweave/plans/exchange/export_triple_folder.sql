WITH triples AS (
    SELECT *, if(idx = 4, 'probe.txt', 'train.txt') AS file_name
    FROM ratings WHERE idx BETWEEN 1 AND 4 AND rating BETWEEN 1 AND 5
)
SELECT file_name,
    row_number() OVER (PARTITION BY file_name ORDER BY movie_id, user_id, row_id) AS line_no,
    concat_ws(' ', user_id, movie_id, rating) AS line
FROM triples
UNION ALL
SELECT 'meta', 1, concat_ws(' ', coalesce(max(user_id), 0), coalesce(max(movie_id), 0)) FROM ratings
UNION ALL
SELECT 'meta', 2, count(*) || ' train.txt' FROM triples WHERE idx < 4
UNION ALL
SELECT 'meta', 3, count(*) || ' probe.txt' FROM triples WHERE idx = 4
