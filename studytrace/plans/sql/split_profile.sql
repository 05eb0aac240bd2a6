-- The size of each log and of both together.
WITH logs AS (
    SELECT 'train' AS split, * FROM train_attempts
    UNION ALL
    SELECT 'holdout', * FROM holdout_attempts
)
SELECT scope AS split, count(attempt_id) AS n_rows,
    count(*) FILTER (correct IN (0, 1)) AS n_labelled, count(*) FILTER (correct = -1) AS n_withheld,
    count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
    count(DISTINCT test_id) AS n_tests, count(DISTINCT tag) AS n_tags,
    avg(correct) FILTER (correct IN (0, 1)) AS labelled_rate
FROM unnest(['train', 'holdout', 'all']) AS scopes(scope)
LEFT JOIN logs ON scope IN (logs.split, 'all')
GROUP BY scope
