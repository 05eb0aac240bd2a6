-- The students' mean rate per decile of attempts.
WITH users AS (
    SELECT user_id, count(item_id) AS n_attempts,
        avg((correct IS NOT DISTINCT FROM 1)::INT) AS answer_rate
    FROM train_attempts
    WHERE correct IS DISTINCT FROM -1 AND user_id IS NOT NULL
    GROUP BY user_id
), decile_edges AS (
    SELECT step, xs[rank + 1] + fraction * (coalesce(xs[rank + 2], 0) - xs[rank + 1]) AS edge
    FROM (
        SELECT *, step * (len(xs) - 1) // 10 AS rank, step * (len(xs) - 1) % 10 / 10 AS fraction
        FROM (
            SELECT list(n_attempts::DOUBLE ORDER BY n_attempts) AS xs, unnest(range(11)) AS step
            FROM users
        )
        WHERE xs IS NOT NULL
    )
), deciles AS (
    SELECT step::INT AS decile, lag(edge) OVER (ORDER BY step) AS lo, edge AS hi
    FROM decile_edges
    QUALIFY step > 0
)
SELECT decile, lo, hi, count(user_id) AS n_users, avg(answer_rate) AS mean_rate
FROM deciles LEFT JOIN users ON n_attempts <= hi AND (n_attempts > lo OR decile = 1)
GROUP BY ALL
