-- Attempts and answer rate per question.
SELECT item_id, count(user_id) AS n_attempts, count(*) FILTER (correct = 1) AS n_correct,
    avg((correct IS NOT DISTINCT FROM 1)::INT) AS answer_rate
FROM train_attempts
WHERE correct IS DISTINCT FROM -1 AND item_id IS NOT NULL
GROUP BY item_id
