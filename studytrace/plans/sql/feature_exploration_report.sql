-- Rows and answer rate per level of each feature.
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
), levels AS (
    UNPIVOT feature_rows ON test_lvl_cat, wday, month_no, retry INTO NAME dimension VALUE level
)
SELECT 'user_lvl_cat' AS dimension, quintile AS level, lo, hi, count(row_id) AS n_rows,
    avg(correct) FILTER (correct IN (0, 1)) AS answer_rate
FROM quintiles LEFT JOIN rated ON user_lvl <= hi AND (user_lvl > lo OR quintile = 1)
GROUP BY quintile, lo, hi
UNION ALL
SELECT dimension, level, NULL, NULL, count(*), avg(correct) FILTER (correct IN (0, 1))
FROM levels
GROUP BY dimension, level
