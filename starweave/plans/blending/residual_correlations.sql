WITH scored AS (
    SELECT DISTINCT p.model_name, p.pred, r.*
    FROM predictions p JOIN ratings r USING (row_id)
    WHERE isfinite(p.pred) AND r.idx = 4 AND r.rating BETWEEN 1 AND 5
), pairs AS (
    SELECT a.model_name AS model_a, b.model_name AS model_b,
        a.pred - a.rating AS x, b.pred - b.rating AS y
    FROM scored a JOIN scored b ON a.row_id = b.row_id AND a.model_name < b.model_name
)
SELECT model_a, model_b, count(*) AS n_rows,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation,
    sqrt(avg(((x + y) / 2) ^ 2)) AS pair_rmse
FROM pairs
GROUP BY model_a, model_b
