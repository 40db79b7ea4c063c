WITH scored AS (
    SELECT DISTINCT p.model_name, p.pred, r.*
    FROM predictions p JOIN ratings r USING (row_id)
    WHERE isfinite(p.pred) AND r.idx = 4 AND r.rating BETWEEN 1 AND 5
), bands AS (
    SELECT user_id, (2 ^ floor(log2(count(*))))::BIGINT AS band
    FROM ratings WHERE idx BETWEEN 1 AND 3 AND rating BETWEEN 1 AND 5
    GROUP BY user_id
)
SELECT model_name, coalesce(band, 0) AS support_band, count(*) AS n_scored,
    avg(pred - rating) AS mean_error, sqrt(avg((pred - rating) ^ 2)) AS rmse
FROM scored LEFT JOIN bands USING (user_id)
GROUP BY model_name, support_band
