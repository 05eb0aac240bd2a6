-- The answer rate per well-supported time since the previous answer.
WITH gaps AS (
    SELECT correct,
        coalesce((epoch_us(ts) - epoch_us(lag(ts) OVER history)) / 1e6, 0) AS elapsed
    FROM train_attempts
    WHERE correct IS DISTINCT FROM -1 AND user_id IS NOT NULL
    WINDOW history AS (PARTITION BY user_id ORDER BY ts NULLS LAST, attempt_id)
)
SELECT elapsed, count(*) AS n_attempts,
    avg((correct IS NOT DISTINCT FROM 1)::INT) AS answer_rate
FROM gaps
GROUP BY elapsed
HAVING count(*) > 100
