-- Each student's last 100 attempts of each log, as lists.
WITH logs AS (
    SELECT 'train' AS split, * FROM train_attempts
    UNION ALL
    SELECT 'holdout', * FROM holdout_attempts
)
SELECT split, user_id, count(*) AS n_rows,
    list(attempt_id ORDER BY ts NULLS LAST, attempt_id)[greatest(count(*) - 99, 1):] AS attempt_ids,
    list(item_id ORDER BY ts NULLS LAST, attempt_id)[greatest(count(*) - 99, 1):] AS item_ids,
    list(test_id ORDER BY ts NULLS LAST, attempt_id)[greatest(count(*) - 99, 1):] AS test_ids,
    list(tag ORDER BY ts NULLS LAST, attempt_id)[greatest(count(*) - 99, 1):] AS tags,
    list(correct ORDER BY ts NULLS LAST, attempt_id)[greatest(count(*) - 99, 1):] AS answers
FROM logs
WHERE user_id IS NOT NULL
GROUP BY split, user_id
