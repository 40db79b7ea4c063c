WITH scored AS (
    SELECT DISTINCT p.model_name, p.pred, r.*
    FROM predictions p JOIN ratings r USING (row_id)
    WHERE isfinite(p.pred) AND r.idx = 4 AND r.rating BETWEEN 1 AND 5
)
SELECT model_name,
    CASE WHEN day_no BETWEEN 1 AND 2243 THEN least(29, (day_no - 1) * 30 // 2242) ELSE -1 END
        AS time_bin,
    count(*) AS n_scored, sqrt(avg((pred - rating) ^ 2)) AS rmse
FROM scored
GROUP BY model_name, time_bin
