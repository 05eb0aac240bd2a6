-- The curves of the ten students around the median number of attempts.
WITH users AS (
    SELECT user_id, count(item_id) AS n_attempts,
        avg((correct IS NOT DISTINCT FROM 1)::INT) AS answer_rate
    FROM train_attempts
    WHERE correct IS DISTINCT FROM -1 AND user_id IS NOT NULL
    GROUP BY user_id
), curves AS (
    SELECT attempt_id, user_id, row_number() OVER history - 1 AS position,
        avg((correct IS NOT DISTINCT FROM 1)::INT) OVER history AS cum_rate
    FROM train_attempts
    WHERE correct IS DISTINCT FROM -1 AND user_id IS NOT NULL
    WINDOW history AS (PARTITION BY user_id ORDER BY ts NULLS LAST, attempt_id)
), chosen AS (
    SELECT * FROM users
    QUALIFY row_number() OVER (ORDER BY n_attempts, user_id)
        - greatest(count(*) OVER () // 2 - 5, 0) BETWEEN 1 AND 10
)
SELECT user_id, position, attempt_id, n_attempts, cum_rate FROM curves JOIN chosen USING (user_id)
