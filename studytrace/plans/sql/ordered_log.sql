-- The training log, numbered in student and time order.
SELECT *, row_number() OVER (ORDER BY user_id NULLS LAST, ts NULLS LAST, attempt_id) - 1
    AS row_index
FROM train_attempts
