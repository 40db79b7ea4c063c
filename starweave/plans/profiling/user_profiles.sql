WITH training AS (
    SELECT * FROM ratings
    WHERE idx BETWEEN 1 AND 3 AND rating BETWEEN 1 AND 5 AND day_no BETWEEN 1 AND 2243
)
SELECT user_id, count(row_id) AS n_ratings, avg(rating) AS mean_rating,
    coalesce(avg(day_no), 0) AS mean_day, list_sort(list_distinct(list(day_no))) AS rating_days
FROM (SELECT DISTINCT user_id FROM ratings) LEFT JOIN training USING (user_id)
GROUP BY user_id
