WITH scored AS (
    SELECT DISTINCT p.model_name, p.pred, r.*
    FROM predictions p JOIN ratings r USING (row_id)
    WHERE isfinite(p.pred) AND r.idx = 4 AND r.rating BETWEEN 1 AND 5
), errors AS (
    SELECT model_name, count(*) AS n_scored,
        (SELECT count(*) FROM ratings WHERE idx = 4 AND rating BETWEEN 1 AND 5) - count(*)
            AS n_missing,
        avg((pred - rating) ^ 2) AS mse, sqrt(mse) AS rmse,
        sqrt(avg((least(5, greatest(1, pred)) - rating) ^ 2)) AS clipped_rmse
    FROM scored GROUP BY model_name
)
SELECT *, (row_number() OVER (ORDER BY rmse, model_name))::INTEGER AS place
FROM errors
