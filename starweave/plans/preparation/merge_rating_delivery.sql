WITH delivered AS (
    SELECT line_no,
        TRY_CAST(split_part(line, ' ', 1) AS BIGINT) AS user_id,
        TRY_CAST(split_part(line, ' ', 2) AS BIGINT) AS movie_id,
        TRY_CAST(split_part(line, ' ', 3) AS BIGINT) AS day_no,
        TRY_CAST(split_part(line, ' ', 4) AS BIGINT) AS rating
    FROM dta_lines WHERE regexp_full_match(line, '[0-9]{1,18}( [0-9]{1,18}){3}')
), versions AS (
    SELECT user_id, movie_id, day_no, rating, 0 AS is_new, row_id AS arrival
    FROM ratings WHERE idx BETWEEN 1 AND 4
    UNION ALL
    SELECT user_id, movie_id, day_no, rating, 1, line_no FROM delivered
)
SELECT user_id, movie_id, day_no::INTEGER AS day_no, rating::INTEGER AS rating,
    CASE
        WHEN min(is_new) OVER pair = 1 THEN 'inserted'
        WHEN max(is_new) OVER pair = 0 THEN 'kept'
        WHEN is_new = 1 THEN 'updated'
        ELSE 'stale'
    END AS outcome
FROM versions
WHERE rating BETWEEN 1 AND 5 AND day_no BETWEEN 1 AND 2243
WINDOW pair AS (PARTITION BY user_id, movie_id)
QUALIFY row_number() OVER (pair ORDER BY day_no DESC, is_new DESC, arrival DESC) = 1
