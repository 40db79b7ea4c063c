WITH sizes AS (
    SELECT folder, TRY_CAST(split_part(line, ' ', 1) AS BIGINT) AS n_users,
        TRY_CAST(split_part(line, ' ', 2) AS BIGINT) AS n_movies
    FROM triple_lines
    WHERE file_name = 'meta' AND line_no = 1 AND regexp_full_match(line, '[0-9]{1,18} [0-9]{1,18}')
), datasets AS (
    SELECT folder, if(line_no = 2, 'train', 'test') AS dataset,
        TRY_CAST(split_part(line, ' ', 1) AS BIGINT) AS n, split_part(line, ' ', 2) AS named
    FROM triple_lines
    WHERE file_name = 'meta' AND line_no IN (2, 3) AND regexp_full_match(line, '[0-9]{1,18} [^ ]+')
), lines AS (
    SELECT *, row_number() OVER (PARTITION BY folder, file_name ORDER BY line_no) AS place,
        TRY_CAST(split_part(line, ' ', 1) AS BIGINT) AS user_id,
        TRY_CAST(split_part(line, ' ', 2) AS BIGINT) AS movie_id,
        TRY_CAST(split_part(line, ' ', 3) AS DOUBLE) AS rating,
        coalesce(TRY_CAST(split_part(line, ' ', 4) AS DOUBLE), 1) AS weight
    FROM triple_lines
)
SELECT folder, dataset, line_no, user_id, movie_id, rating, weight
FROM lines JOIN sizes USING (folder) JOIN datasets USING (folder)
WHERE file_name = named AND place <= n
    AND regexp_full_match(line, '[0-9]{1,18} [0-9]{1,18}( -?[0-9]{1,9}([.][0-9]+)?){1,2}')
    AND user_id BETWEEN 1 AND n_users AND movie_id BETWEEN 1 AND n_movies
