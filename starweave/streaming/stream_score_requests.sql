WITH users AS (
    SELECT user_id, [if(isfinite(x), x, 0) FOR x IN pmf_factors] AS factors
    FROM user_params WHERE pmf_factors IS NOT NULL
), movies AS (
    SELECT movie_id, [if(isfinite(x), x, 0) FOR x IN pmf_factors] AS factors
    FROM movie_params WHERE pmf_factors IS NOT NULL
)
SELECT row_id, user_id, movie_id, u.factors IS NULL OR m.factors IS NULL AS is_cold,
    if(is_cold, NULL, least(5, greatest(1, list_dot_product(u.factors, m.factors)))) AS pred
FROM ratings LEFT JOIN users u USING (user_id) LEFT JOIN movies m USING (movie_id)
WHERE idx = 5
