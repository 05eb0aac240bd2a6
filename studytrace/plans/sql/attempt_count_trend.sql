-- The line through the mean rates per number of attempts.
WITH users AS (
    SELECT user_id, count(item_id) AS n_attempts,
        avg((correct IS NOT DISTINCT FROM 1)::INT) AS answer_rate
    FROM train_attempts
    WHERE correct IS DISTINCT FROM -1 AND user_id IS NOT NULL
    GROUP BY user_id
), points AS (
    SELECT n_attempts, count(*) AS n_users, avg(answer_rate) AS mean_rate
    FROM users
    GROUP BY n_attempts
)
SELECT count(*) AS n_points,
    if(min(n_attempts) < max(n_attempts), regr_slope(mean_rate, n_attempts), NULL) AS slope,
    if(min(n_attempts) < max(n_attempts), regr_intercept(mean_rate, n_attempts), NULL)
        AS intercept
FROM points
