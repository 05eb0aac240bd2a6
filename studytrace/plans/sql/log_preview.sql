-- The first and last five rows in student and time order.
SELECT row_number() OVER (ORDER BY user_id NULLS LAST, ts NULLS LAST, attempt_id) - 1 AS row_index,
    attempt_id, user_id, item_id, test_id, correct, ts, tag
FROM train_attempts
QUALIFY row_index < 5 OR row_index >= count(*) OVER () - 5
