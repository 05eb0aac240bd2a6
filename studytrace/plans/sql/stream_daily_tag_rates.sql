-- Attempts and answer rate per day and tag.
SELECT ts::DATE AS day, tag,
    count(user_id) AS n_attempts, count(*) FILTER (correct = 1) AS n_correct,
    avg((correct IS NOT DISTINCT FROM 1)::INT) AS answer_rate
FROM train_attempts
WHERE correct IS DISTINCT FROM -1 AND ts IS NOT NULL AND tag IS NOT NULL
GROUP BY ALL
