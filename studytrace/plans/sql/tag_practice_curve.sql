-- The answer rate at each encounter with a tag.
WITH numbered AS (
    SELECT tag, correct,
        row_number() OVER (PARTITION BY user_id, tag ORDER BY ts NULLS LAST, attempt_id)
            AS encounter
    FROM train_attempts
    WHERE correct IN (0, 1) AND user_id IS NOT NULL AND tag IS NOT NULL
)
SELECT tag, encounter, count(*) AS n_users, avg(correct) AS answer_rate FROM numbered GROUP BY ALL
