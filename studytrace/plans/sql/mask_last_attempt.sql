-- The training log with each student's last known answer withheld.
WITH flagged AS (
    SELECT *, coalesce(correct IN (0, 1), false) AND user_id IS NOT NULL AND row_number() OVER (
        PARTITION BY user_id, correct IN (0, 1) ORDER BY ts DESC NULLS FIRST, attempt_id DESC
    ) = 1 AS is_target
    FROM train_attempts
)
SELECT attempt_id, user_id, item_id, test_id, if(is_target, -1, correct) AS correct, ts, tag,
    if(is_target, flagged.correct, NULL) AS hidden_answer
FROM flagged
