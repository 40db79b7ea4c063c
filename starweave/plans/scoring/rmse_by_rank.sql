WITH user_factors AS (
    SELECT user_id, k,
        if(isfinite(pmf_factors[k]), pmf_factors[k], 0) AS w
    FROM user_params, generate_series(1, 10) AS components(k)
), movie_factors AS (
    SELECT movie_id, k,
        if(isfinite(pmf_factors[k]), pmf_factors[k], 0) AS h
    FROM movie_params, generate_series(1, 10) AS components(k)
), terms AS (
    SELECT r.*, coalesce(w, 0) AS w, coalesce(h, 0) AS h
    FROM (SELECT *, unnest(generate_series(1, 10)) AS k FROM ratings) r
    LEFT JOIN user_factors USING (user_id, k)
    LEFT JOIN movie_factors USING (movie_id, k)
    WHERE idx BETWEEN 1 AND 4 AND rating BETWEEN 1 AND 5
), errors AS (
    SELECT idx, k, rating - sum(w * h) OVER (PARTITION BY row_id ORDER BY k) AS e FROM terms
)
SELECT if(idx = 4, 'probe', 'train') AS dataset, k::INTEGER AS n_components,
    count(*) AS n_ratings, sqrt(avg(e * e)) AS rmse
FROM errors
GROUP BY dataset, k
