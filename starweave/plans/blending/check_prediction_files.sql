WITH lines AS (
    SELECT model_name, idx, row_number() OVER (PARTITION BY model_name, idx ORDER BY line_no) AS k,
        CASE WHEN regexp_full_match(line, '-?[0-9]{1,9}([.][0-9]+)?')
            THEN TRY_CAST(line AS DOUBLE) END AS pred
    FROM pred_lines
), truth AS (
    SELECT idx, rating, row_number() OVER (PARTITION BY idx ORDER BY user_id, movie_id, row_id) AS k
    FROM ratings
)
SELECT model_name, idx, count(*) AS n_lines, coalesce(n, 0) AS n_expected,
    count(*) FILTER (pred IS NULL) AS n_unreadable,
    count(*) FILTER (pred < 1 OR pred > 5) AS n_outside,
    CASE WHEN idx = 4 AND count(*) = n
        THEN sqrt(avg((pred - rating) ^ 2) FILTER (rating BETWEEN 1 AND 5)) END AS rmse
FROM lines
LEFT JOIN truth USING (idx, k)
LEFT JOIN (SELECT idx, count(*) AS n FROM ratings GROUP BY idx) USING (idx)
GROUP BY model_name, idx, n
