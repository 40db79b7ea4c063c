WITH fitted AS (
    FROM ratings WHERE idx = 4 AND rating BETWEEN 1 AND 5 AND day_no IS NOT NULL
), asked AS (
    FROM ratings WHERE idx = 2 AND day_no IS NOT NULL
), gaps AS (
    SELECT
        asked.row_id, fitted.row_id AS neighbour_id, fitted.rating,
        asked.row_id::HUGEINT - fitted.row_id AS a, asked.user_id::HUGEINT - fitted.user_id AS b,
        asked.movie_id::HUGEINT - fitted.movie_id AS c, asked.day_no::HUGEINT - fitted.day_no AS d
    FROM asked, fitted
), nearest AS (
    SELECT row_id, neighbour_id, rating, a * a + b * b + c * c + d * d AS squared
    FROM gaps
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY squared, neighbour_id) <= 10
), weighted AS (
    SELECT *, exp(-squared / max(squared) OVER (PARTITION BY row_id)) AS weight FROM nearest
), predicted AS (
    SELECT
        row_id,
        list(neighbour_id ORDER BY squared, neighbour_id) AS neighbour_ids,
        sqrt(max(squared)) AS radius,
        sum(weight * rating) / sum(weight) AS pred
    FROM weighted
    GROUP BY row_id
)
SELECT row_id, coalesce(neighbour_ids, []) AS neighbour_ids, radius, pred
FROM asked LEFT JOIN predicted USING (row_id)
