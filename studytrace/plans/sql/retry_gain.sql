-- First against second tries, per question.
WITH links AS (
    SELECT * FROM train_attempts
    WHERE correct IN (0, 1) AND user_id IS NOT NULL AND item_id IS NOT NULL
), pairs AS (
    SELECT item_id, list(correct ORDER BY ts NULLS LAST, attempt_id) AS tries
    FROM links
    GROUP BY user_id, item_id
    HAVING count(*) > 1
)
SELECT item_id, count(*) AS n_users, avg(tries[1]) AS first_rate, avg(tries[2]) AS second_rate,
    count(*) FILTER (tries[1] < tries[2]) AS n_gained,
    count(*) FILTER (tries[1] > tries[2]) AS n_lost
FROM pairs
GROUP BY item_id
