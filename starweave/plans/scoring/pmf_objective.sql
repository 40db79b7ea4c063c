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
    WHERE idx BETWEEN 1 AND 3 AND rating BETWEEN 1 AND 5
), by_row AS (
    SELECT rating - sum(w * h) AS e, sum(w * w) AS ww, sum(h * h) AS hh
    FROM terms GROUP BY row_id, rating
)
SELECT count(*) AS n_ratings, coalesce(sum(e * e), 0) AS loss, coalesce(sum(ww), 0) AS user_norm,
    coalesce(sum(hh), 0) AS movie_norm, loss + 0.1 * (user_norm + movie_norm) AS objective
FROM by_row
