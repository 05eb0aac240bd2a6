-- The answer rate by ability quintile and paper level.
WITH rated AS (
    SELECT * FROM feature_rows WHERE isfinite(user_lvl)
), quintile_edges AS (
    SELECT step, xs[rank + 1] + fraction * (coalesce(xs[rank + 2], 0) - xs[rank + 1]) AS edge
    FROM (
        SELECT *, step * (len(xs) - 1) // 5 AS rank, step * (len(xs) - 1) % 5 / 5 AS fraction
        FROM (
            SELECT list(user_lvl::DOUBLE ORDER BY user_lvl) AS xs, unnest(range(6)) AS step
            FROM rated
        )
        WHERE xs IS NOT NULL
    )
), quintiles AS (
    SELECT step::INT AS quintile, lag(edge) OVER (ORDER BY step) AS lo, edge AS hi
    FROM quintile_edges
    QUALIFY step > 0
)
SELECT quintile AS user_lvl_cat, test_lvl_cat, count(*) AS n_rows,
    count(DISTINCT user_id) AS n_users, avg(correct) AS answer_rate
FROM quintiles JOIN rated ON user_lvl <= hi AND (user_lvl > lo OR quintile = 1)
WHERE test_lvl_cat IS NOT NULL AND correct IN (0, 1)
GROUP BY ALL
