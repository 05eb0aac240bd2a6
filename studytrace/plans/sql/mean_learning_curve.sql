-- The learning curve averaged over all students.
WITH curves AS (
    SELECT attempt_id, user_id, row_number() OVER history - 1 AS position,
        correct,
        avg((correct IS NOT DISTINCT FROM 1)::INT) OVER history AS cum_rate
    FROM train_attempts
    WHERE correct IS DISTINCT FROM -1 AND user_id IS NOT NULL
    WINDOW history AS (PARTITION BY user_id ORDER BY ts NULLS LAST, attempt_id)
)
SELECT position, count(*) AS n_users, avg((correct IS NOT DISTINCT FROM 1)::INT) AS answer_rate,
    avg(cum_rate) AS mean_cum_rate
FROM curves
GROUP BY position
