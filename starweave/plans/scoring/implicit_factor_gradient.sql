WITH training AS (
    SELECT * FROM ratings WHERE idx BETWEEN 1 AND 3 AND rating BETWEEN 1 AND 5
), user_factors AS (
    SELECT user_id, k,
        if(isfinite(factors[k]), factors[k], 0) AS p
    FROM user_params, generate_series(1, 8) AS components(k)
), movie_factors AS (
    SELECT movie_id, k,
        if(isfinite(factors[k]), factors[k], 0) AS q,
        if(isfinite(implicit_factors[k]), implicit_factors[k], 0) AS y
    FROM movie_params, generate_series(1, 8) AS components(k)
), feedback AS (
    SELECT user_id, k, sum(y) / sqrt(n) AS z
    FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS n FROM training)
    JOIN movie_factors USING (movie_id)
    GROUP BY user_id, k, n
), biased AS (
    SELECT r.*, (SELECT avg(rating) FROM training)
        + if(isfinite(u.bias), u.bias, 0) + if(isfinite(m.bias), m.bias, 0) AS base
    FROM ratings r
    LEFT JOIN user_params u USING (user_id)
    LEFT JOIN movie_params m USING (movie_id)
    WHERE idx BETWEEN 1 AND 3 AND rating BETWEEN 1 AND 5
), errors AS (
    SELECT user_id, movie_id, count(*) OVER (PARTITION BY user_id) AS n,
        base + coalesce(sum(q * (coalesce(p, 0) + coalesce(z, 0))), 0) - rating AS e
    FROM biased
    LEFT JOIN movie_factors USING (movie_id)
    LEFT JOIN user_factors USING (user_id, k)
    LEFT JOIN feedback USING (user_id, k)
    GROUP BY row_id, user_id, movie_id, rating, base
), shares AS (
    SELECT user_id, k, sum(e * q / sqrt(n)) AS g
    FROM errors JOIN movie_factors USING (movie_id)
    GROUP BY user_id, k
), elements AS (
    SELECT movie_id, k, count(*) AS n_ratings, coalesce(sum(g), 0) AS g
    FROM (SELECT *, unnest(generate_series(1, 8)) AS k FROM training)
    LEFT JOIN shares USING (user_id, k)
    GROUP BY movie_id, k
)
SELECT movie_id, n_ratings, list(g ORDER BY k) AS gradient
FROM elements
GROUP BY movie_id, n_ratings
