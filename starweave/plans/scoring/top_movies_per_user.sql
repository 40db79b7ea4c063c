WITH users AS (
    SELECT user_id, [if(isfinite(x), x, 0) FOR x IN pmf_factors] AS factors
    FROM user_params WHERE pmf_factors IS NOT NULL
), movies AS (
    SELECT movie_id, [if(isfinite(x), x, 0) FOR x IN pmf_factors] AS factors
    FROM movie_params WHERE pmf_factors IS NOT NULL
), scores AS (
    SELECT user_id, movie_id, round(list_dot_product(u.factors, m.factors), 6) AS score
    FROM users u, movies m
)
SELECT user_id,
    (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id))::INTEGER AS place,
    movie_id, score
FROM scores ANTI JOIN (FROM ratings WHERE idx BETWEEN 1 AND 3) USING (user_id, movie_id)
QUALIFY place <= 10
