-- The size of the training log and its percent correct.
SELECT count(*) AS n_rows,
    count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
    count(DISTINCT test_id) AS n_tests, count(DISTINCT tag) AS n_tags,
    100 * avg((correct IS NOT DISTINCT FROM 1)::INT) AS percent_correct,
    count(*) FILTER (substr(item_id, 2, 6) = substr(test_id, 2, 3) || substr(test_id, 8))
        AS n_consistent
FROM train_attempts
WHERE correct IS DISTINCT FROM -1
