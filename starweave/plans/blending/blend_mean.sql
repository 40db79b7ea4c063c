SELECT row_id, idx, count(p.pred)::INTEGER AS n_models,
    if(n_models > 0, least(5, greatest(1, avg(p.pred))), NULL) AS pred
FROM ratings LEFT JOIN (SELECT DISTINCT * FROM predictions WHERE isfinite(pred)) p USING (row_id)
WHERE idx IN (4, 5)
GROUP BY row_id, idx
