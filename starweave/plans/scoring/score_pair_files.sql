WITH split AS (
    SELECT folder, file_name, line_no,
        if(regexp_full_match(line, '[0-9]{1,18} [0-9]{1,18}( -?[0-9]{1,9}([.][0-9]+)?){1,2}'),
            string_split(line, ' '), NULL) AS fields
    FROM triple_lines WHERE file_name != 'meta'
), pairs AS (
    SELECT folder, file_name, line_no, fields[1]::BIGINT AS user_id, fields[2]::BIGINT AS movie_id,
        fields[3]::DOUBLE AS rating
    FROM split
), scored AS (
    SELECT pairs.*,
        if(rating IS NULL, NULL, coalesce(list_dot_product(
            [if(isfinite(x), x, 0) FOR x IN u.pmf_factors],
            [if(isfinite(x), x, 0) FOR x IN m.pmf_factors]), 0)) AS pred
    FROM pairs LEFT JOIN user_params u USING (user_id) LEFT JOIN movie_params m USING (movie_id)
)
SELECT folder, file_name, line_no, user_id, movie_id, pred,
    sqrt(avg((pred - rating) ** 2) OVER (PARTITION BY folder, file_name)) AS file_rmse
FROM scored
