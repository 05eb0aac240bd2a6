-- Each student's early and late rate, and the slope of their answers.
WITH numbered AS (
    SELECT user_id, correct, count(*) OVER (PARTITION BY user_id) AS n,
        row_number() OVER (PARTITION BY user_id ORDER BY ts NULLS LAST, attempt_id) - 1 AS position
    FROM train_attempts
    WHERE correct IN (0, 1) AND user_id IS NOT NULL
)
SELECT user_id, n AS n_rows,
    avg(correct) FILTER (position < n // 2) AS early_rate,
    avg(correct) FILTER (position >= n - n // 2) AS late_rate,
    CASE WHEN n = 1 THEN NULL WHEN abs(regr_slope(correct, position)) < 1e-14 THEN 0
        ELSE regr_slope(correct, position) END AS slope
FROM numbered
GROUP BY user_id, n
