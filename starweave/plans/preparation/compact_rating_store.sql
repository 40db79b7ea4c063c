WITH ranges AS (
    SELECT column_name, min(number) AS lowest, max(number) AS highest
    FROM (
        SELECT unnest(['row_id', 'user_id', 'movie_id', 'day_no', 'rating', 'idx']) AS column_name,
            unnest([row_id, user_id, movie_id, day_no, rating, idx]) AS number
        FROM (SELECT 1) LEFT JOIN ratings ON true
    )
    GROUP BY column_name
)
SELECT *,
    CASE
        WHEN lowest < -2147483648 OR highest > 2147483647 THEN 'bigint'
        WHEN lowest < -32768 OR highest > 32767 THEN 'int'
        WHEN lowest < -128 OR highest > 127 THEN 'smallint'
        ELSE 'tinyint'
    END AS stored_type
FROM ranges
