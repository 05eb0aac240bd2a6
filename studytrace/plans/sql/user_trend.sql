-- The line of the students' rate on their attempts.
WITH users AS (
    SELECT user_id, count(item_id) AS n_attempts,
        avg((correct IS NOT DISTINCT FROM 1)::INT) AS answer_rate
    FROM train_attempts
    WHERE correct IS DISTINCT FROM -1 AND user_id IS NOT NULL
    GROUP BY user_id
)
SELECT count(*) AS n_users,
    if(min(n_attempts) < max(n_attempts), regr_slope(answer_rate, n_attempts), NULL) AS slope,
    if(min(n_attempts) < max(n_attempts), regr_intercept(answer_rate, n_attempts), NULL)
        AS intercept,
    if(min(n_attempts) < max(n_attempts) AND min(answer_rate) < max(answer_rate),
        corr(answer_rate, n_attempts), NULL) AS corr
FROM users
