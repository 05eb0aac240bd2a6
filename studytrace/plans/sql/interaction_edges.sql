-- The student-question edges with their latest outcome and degrees.
WITH links AS (
    SELECT * FROM train_attempts
    WHERE correct IN (0, 1) AND user_id IS NOT NULL AND item_id IS NOT NULL
)
SELECT user_id, item_id, count(*) AS n_attempts,
    last(correct ORDER BY ts NULLS LAST, attempt_id) AS last_correct,
    count(*) OVER (PARTITION BY user_id) AS user_degree,
    count(*) OVER (PARTITION BY item_id) AS item_degree
FROM links
GROUP BY user_id, item_id
