-- The line through the midpoints of the non-empty bins of attempts.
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
), bins AS (
    SELECT bin::INT AS bin, (bin - 1) * span // 300 AS lo, bin * span // 300 AS hi
    FROM (SELECT max(n_attempts) - min(n_attempts) AS span, unnest(range(1, 300)) AS bin FROM users)
    WHERE span IS NOT NULL
), means AS (
    SELECT bin, lo, hi, (lo + hi) // 2 AS mid, count(mean_rate) AS n_points,
        avg(mean_rate) AS mean_rate
    FROM bins LEFT JOIN points ON n_attempts > lo AND n_attempts <= hi
    GROUP BY bin, lo, hi
)
SELECT count(*) AS n_bins,
    if(min(mid) < max(mid), regr_slope(mean_rate, mid), NULL) AS slope,
    if(min(mid) < max(mid), regr_intercept(mean_rate, mid), NULL)
        AS intercept
FROM means
WHERE n_points > 0
