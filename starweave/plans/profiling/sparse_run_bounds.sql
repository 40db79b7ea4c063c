WITH training AS (
    SELECT * FROM ratings WHERE idx = 1 AND rating BETWEEN 1 AND 5
), sorted AS (
    SELECT 'user' AS side, user_id AS entity_id, row_number() OVER (ORDER BY user_id) AS place
    FROM training
    UNION ALL
    SELECT 'movie', movie_id, row_number() OVER (ORDER BY movie_id) FROM training
)
SELECT side, entity_id, min(place) - 1 AS run_start, max(place) AS run_end
FROM sorted
GROUP BY side, entity_id
