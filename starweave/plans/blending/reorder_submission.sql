WITH lines AS (
    SELECT model_name, line, row_number() OVER (PARTITION BY model_name ORDER BY line_no) AS k,
        count(*) OVER (PARTITION BY model_name) AS n
    FROM pred_lines WHERE idx = 5
), qual AS (
    SELECT *, row_number() OVER (ORDER BY user_id, movie_id, row_id) AS k, count(*) OVER () AS n,
        row_number() OVER (ORDER BY movie_id, user_id, row_id) AS seq_no
    FROM ratings WHERE idx = 5
)
SELECT model_name, seq_no, row_id, user_id, movie_id, line
FROM lines JOIN qual USING (k, n)
