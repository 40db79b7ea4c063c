WITH pairs AS (
    SELECT line_no, TRY_CAST(i.line AS INTEGER) AS idx,
        TRY_CAST(split_part(d.line, ' ', 1) AS BIGINT) AS user_id,
        TRY_CAST(split_part(d.line, ' ', 2) AS BIGINT) AS movie_id,
        TRY_CAST(split_part(d.line, ' ', 3) AS BIGINT) AS day_no,
        TRY_CAST(split_part(d.line, ' ', 4) AS BIGINT) AS rating
    FROM dta_lines d JOIN idx_lines i USING (line_no)
    WHERE regexp_full_match(d.line, '[0-9]{1,18}( [0-9]{1,18}){3}')
        AND regexp_full_match(i.line, '[1-5]')
), training AS (
    SELECT * FROM pairs WHERE idx BETWEEN 1 AND 3 AND rating BETWEEN 1 AND 5
), predicted AS (
    SELECT pairs.*, coalesce(by_movie, mean) + coalesce(by_user, mean) - mean AS pred
    FROM pairs
    LEFT JOIN (SELECT user_id, avg(rating) AS by_user FROM training GROUP BY 1) USING (user_id)
    LEFT JOIN (SELECT movie_id, avg(rating) AS by_movie FROM training GROUP BY 1) USING (movie_id),
    (SELECT avg(rating) AS mean FROM training)
    WHERE idx IN (4, 5)
)
SELECT line_no, idx,
    row_number() OVER (PARTITION BY idx ORDER BY movie_id, user_id, line_no) AS seq_no,
    user_id, movie_id, CASE WHEN pred < 1 THEN 1 WHEN pred > 5 THEN 5 ELSE pred END AS pred
FROM predicted
