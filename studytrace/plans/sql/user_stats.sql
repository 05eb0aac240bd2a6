-- Attempts and answer rate per student.
SELECT user_id, count(item_id) AS n_attempts, count(*) FILTER (correct = 1) AS n_correct,
    avg((correct IS NOT DISTINCT FROM 1)::INT) AS answer_rate
FROM train_attempts
WHERE correct IS DISTINCT FROM -1 AND user_id IS NOT NULL
GROUP BY user_id
