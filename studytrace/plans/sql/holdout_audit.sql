-- Whether each holdout student has just their last answer withheld.
SELECT user_id, count(*) AS n_rows, count(*) FILTER (correct IN (0, 1)) AS n_labelled,
    count(*) FILTER (correct = -1) AS n_withheld,
    last(correct IS NOT DISTINCT FROM -1 ORDER BY ts NULLS LAST, attempt_id) AS last_withheld,
    last_withheld AND n_withheld = 1 AS is_valid,
    user_id IN (SELECT user_id FROM train_attempts WHERE user_id IS NOT NULL) AS in_train
FROM holdout_attempts
WHERE user_id IS NOT NULL
GROUP BY user_id
