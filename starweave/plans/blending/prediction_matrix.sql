WITH usable AS (
    SELECT DISTINCT * FROM predictions
    WHERE isfinite(pred) AND model_name IN ('baseline', 'factor', 'neighbour', 'network')
)
SELECT row_id, idx, if(idx = 4 AND r.rating BETWEEN 1 AND 5, r.rating, NULL) AS rating,
    max(pred) FILTER (model_name = 'baseline') AS baseline,
    max(pred) FILTER (model_name = 'factor') AS factor,
    max(pred) FILTER (model_name = 'neighbour') AS neighbour,
    max(pred) FILTER (model_name = 'network') AS network,
    count(pred)::INTEGER AS n_models
FROM ratings r LEFT JOIN usable USING (row_id)
WHERE idx IN (4, 5)
GROUP BY row_id, idx, r.rating
