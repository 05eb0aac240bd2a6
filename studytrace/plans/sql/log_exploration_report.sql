-- The headline figures of the training log.
WITH users AS (
    SELECT user_id, count(item_id) AS n_attempts,
        avg((correct IS NOT DISTINCT FROM 1)::INT) AS answer_rate
    FROM train_attempts
    WHERE correct IS DISTINCT FROM -1 AND user_id IS NOT NULL
    GROUP BY user_id
), tags AS (
    SELECT tag, count(user_id) AS n_attempts,
        avg((correct IS NOT DISTINCT FROM 1)::INT) AS answer_rate
    FROM train_attempts
    WHERE correct IS DISTINCT FROM -1 AND tag IS NOT NULL
    GROUP BY tag
)
SELECT count(*) AS n_rows,
    count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
    count(DISTINCT test_id) AS n_tests, count(DISTINCT tag) AS n_tags,
    100 * avg((correct IS NOT DISTINCT FROM 1)::INT) AS percent_correct,
    count(*) FILTER (substr(item_id, 2, 6) = substr(test_id, 2, 3) || substr(test_id, 8))
        AS n_consistent,
    (SELECT corr(answer_rate, n_attempts) FROM users
        HAVING min(n_attempts) < max(n_attempts) AND min(answer_rate) < max(answer_rate))
        AS user_corr,
    (SELECT corr(answer_rate, n_attempts) FROM tags
        HAVING min(n_attempts) < max(n_attempts) AND min(answer_rate) < max(answer_rate))
        AS tag_corr
FROM train_attempts
WHERE correct IS DISTINCT FROM -1
