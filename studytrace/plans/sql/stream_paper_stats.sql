-- Attempts and answer rate per paper, over the feed's current versions.
WITH delivered AS (
    SELECT attempt_id, user_id, item_id, test_id, correct, ts, tag
    FROM attempt_feed
    QUALIFY row_number() OVER (PARTITION BY attempt_id ORDER BY delivery_id DESC) = 1
)
SELECT test_id, count(user_id) AS n_attempts, count(*) FILTER (correct = 1) AS n_correct,
    avg((correct IS NOT DISTINCT FROM 1)::INT) AS answer_rate
FROM delivered
WHERE correct IS DISTINCT FROM -1 AND test_id IS NOT NULL
GROUP BY test_id
