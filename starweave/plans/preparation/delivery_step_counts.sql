WITH parsed AS (
    SELECT
        line_no,
        try_cast(split_part(line, ' ', 2) AS BIGINT) AS movie_id,
        try_cast(split_part(line, ' ', 4) AS BIGINT) AS rating
    FROM dta_lines
    WHERE regexp_full_match(line, '[0-9]{1,18}( [0-9]{1,18}){3}')
), split AS (
    SELECT movie_id, rating, try_cast(line AS INT) AS idx
    FROM parsed JOIN idx_lines USING (line_no)
    WHERE line IN ('1', '2', '3', '4', '5')
), rated AS (
    FROM split WHERE idx <= 3 AND rating BETWEEN 1 AND 5
), scored AS (
    FROM split WHERE idx > 3 AND movie_id IN (SELECT movie_id FROM rated)
), steps (step_no, step_name, rows_in, accepted, rows_out) AS (
    SELECT 1, 'parse', (SELECT count(*) FROM dta_lines), count(*), count(*) FROM parsed
    UNION ALL
    SELECT 2, 'split', (SELECT count(*) FROM parsed), count(*), count(*) FROM split
    UNION ALL
    SELECT 3, 'fit', (SELECT count(*) FROM split WHERE idx <= 3), count(*), count(DISTINCT movie_id)
    FROM rated
    UNION ALL
    SELECT 4, 'score', (SELECT count(*) FROM split WHERE idx > 3), count(*), count(*) FROM scored
)
SELECT step_no, step_name, rows_in, rows_in - accepted AS rows_rejected, rows_out FROM steps
