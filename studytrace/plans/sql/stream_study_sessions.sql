-- Each student's answers, split at breaks of more than half an hour.
WITH gaps AS (
    SELECT *, coalesce((epoch_us(ts) - epoch_us(lag(ts) OVER history)) / 1e6, 0) AS elapsed
    FROM train_attempts
    WHERE correct IS DISTINCT FROM -1 AND user_id IS NOT NULL
    WINDOW history AS (PARTITION BY user_id ORDER BY ts NULLS LAST, attempt_id)
), numbered AS (
    SELECT *, sum((elapsed > 1800)::INT) OVER (PARTITION BY user_id ORDER BY ts) AS session
    FROM gaps
    WHERE ts IS NOT NULL
)
SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_rows,
    avg((correct IS NOT DISTINCT FROM 1)::INT) AS answer_rate
FROM numbered
GROUP BY user_id, session
