-- The curves of the nine students with the most answers.
WITH curves AS (
    SELECT attempt_id, user_id, row_number() OVER history - 1 AS position,
        avg((correct IS NOT DISTINCT FROM 1)::INT) OVER history AS cum_rate,
        if(count(correct) OVER last_70 = 70, avg((correct = 1)::INT) OVER last_70, NULL)
            AS rate_70,
        if(count(correct) OVER last_100 = 100, avg((correct = 1)::INT) OVER last_100, NULL)
            AS rate_100,
        if(count(correct) OVER last_120 = 120, avg((correct = 1)::INT) OVER last_120, NULL)
            AS rate_120
    FROM train_attempts
    WHERE correct IS DISTINCT FROM -1 AND user_id IS NOT NULL
    WINDOW history AS (PARTITION BY user_id ORDER BY ts NULLS LAST, attempt_id),
        last_70 AS (history ROWS 69 PRECEDING),
        last_100 AS (history ROWS 99 PRECEDING),
        last_120 AS (history ROWS 119 PRECEDING)
), leaders AS (
    SELECT user_id, row_number() OVER (ORDER BY count(correct) DESC, user_id)::INT AS user_rank
    FROM train_attempts
    WHERE correct IS DISTINCT FROM -1 AND user_id IS NOT NULL
    GROUP BY user_id
)
SELECT user_id, position, user_rank, attempt_id, cum_rate, rate_70, rate_100, rate_120
FROM curves JOIN leaders USING (user_id)
WHERE user_rank <= 9
