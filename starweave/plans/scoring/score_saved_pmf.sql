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
    WHERE idx IN (4, 5)
)
SELECT row_id, user_id, movie_id, idx, sum(w * h) AS pred
FROM terms
GROUP BY row_id, user_id, movie_id, idx
