WITH targets AS (
    SELECT model_name, row_id, idx,
        row_number() OVER (per_file ORDER BY movie_id, user_id, row_id) AS mu_line_no,
        row_number() OVER (per_file ORDER BY user_id, movie_id, row_id) AS um_line_no
    FROM ratings, (SELECT DISTINCT model_name FROM predictions)
    WHERE idx IN (4, 5)
    WINDOW per_file AS (PARTITION BY model_name, idx)
)
SELECT targets.*,
    if(isfinite(pred), if(pred < 0, '-', '') || printf('%.3f', abs(pred)), 'nan') AS line
FROM targets LEFT JOIN (SELECT DISTINCT * FROM predictions) USING (model_name, row_id)
