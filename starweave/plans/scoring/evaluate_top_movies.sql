WITH users AS (
    SELECT user_id, [if(isfinite(x), x, 0) FOR x IN pmf_factors] AS factors
    FROM user_params WHERE pmf_factors IS NOT NULL
), seen AS (
    FROM ratings WHERE idx BETWEEN 1 AND 3
), movies AS (
    SELECT movie_id, [if(isfinite(x), x, 0) FOR x IN pmf_factors] AS factors,
        (SELECT count(*) FROM seen WHERE seen.movie_id = movie_params.movie_id) AS audience
    FROM movie_params WHERE pmf_factors IS NOT NULL
), praised AS (
    SELECT DISTINCT user_id, movie_id, true AS liked FROM ratings WHERE idx = 4 AND rating IN (4, 5)
), recommenders(recommender) AS (
    VALUES ('pmf'), ('popular')
), scores AS (
    SELECT recommender, user_id, movie_id,
        if(recommender = 'pmf', round(list_dot_product(u.factors, m.factors), 6), audience) AS score
    FROM recommenders, users u, movies m
), candidates AS (
    SELECT recommender, user_id, liked,
        row_number() OVER (PARTITION BY recommender, user_id ORDER BY score DESC, movie_id) AS place
    FROM scores ANTI JOIN seen USING (user_id, movie_id) LEFT JOIN praised USING (user_id, movie_id)
), judged AS (
    SELECT recommender, user_id, count(*) AS n_liked, count_if(place <= 10) AS hits,
        sum(if(place <= 10, 1 / log2(place + 1), 0)) AS gain
    FROM candidates WHERE liked GROUP BY ALL
)
SELECT recommender, count(user_id) AS n_users, avg(hits / 10) AS precision_at_10,
    avg(hits / n_liked) AS recall_at_10,
    avg(gain / list_sum([1 / log2(p + 1) FOR p IN generate_series(1, least(n_liked, 10))]))
        AS ndcg_at_10
FROM recommenders LEFT JOIN judged USING (recommender)
GROUP BY recommender
