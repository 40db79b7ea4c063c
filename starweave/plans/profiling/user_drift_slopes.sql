WITH training AS (
    SELECT * FROM ratings
    WHERE idx BETWEEN 1 AND 3 AND rating BETWEEN 1 AND 5 AND day_no BETWEEN 1 AND 2243
), distances AS (
    SELECT user_id, rating - avg(rating) OVER (PARTITION BY movie_id) AS e,
        day_no - avg(day_no) OVER (PARTITION BY user_id) AS d
    FROM training
), points AS (
    SELECT user_id, e, sign(d) * pow(abs(d), 0.4) AS dev FROM distances
), slopes AS (
    SELECT user_id, count(*) AS n_ratings, avg(e) AS mean_e, avg(dev) AS mean_dev,
        (avg(dev * e) - avg(dev) * avg(e) / 1.03)
            / (avg(dev * dev) + 50 - avg(dev) * avg(dev) / 1.03) AS slope
    FROM points GROUP BY user_id
)
SELECT user_id, n_ratings, (mean_e - slope * mean_dev) / 1.03 AS bias, slope
FROM slopes
