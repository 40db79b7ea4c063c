WITH parts(file_name, idx) AS (
    VALUES ('train', 1), ('train', 2), ('train', 3), ('qual_probe', 5), ('qual_probe', 4)
), entries AS (
    SELECT *
    FROM ratings JOIN parts USING (idx)
    WHERE file_name != 'train' OR rating BETWEEN 1 AND 5
), size AS (
    SELECT concat_ws(' ', coalesce(max(user_id), 0), coalesce(max(movie_id), 0)) AS dimensions
    FROM entries WHERE file_name = 'train'
), files AS (
    SELECT file_name, count(row_id) AS n
    FROM (SELECT DISTINCT file_name FROM parts) LEFT JOIN entries USING (file_name)
    GROUP BY file_name
)
SELECT file_name,
    2 + row_number() OVER (PARTITION BY file_name ORDER BY idx != 5, movie_id, user_id, row_id)
        AS line_no,
    concat_ws(' ', user_id, movie_id, coalesce(rating, 0)) AS line
FROM entries
UNION ALL
SELECT file_name, 1, '%%MatrixMarket matrix coordinate real general' FROM files
UNION ALL
SELECT file_name, 2, concat_ws(' ', dimensions, n) FROM files, size
