-- The correlation of each question's answers with the students' other answers.
WITH links AS (
    SELECT * FROM train_attempts
    WHERE correct IN (0, 1) AND user_id IS NOT NULL AND item_id IS NOT NULL
), rested AS (
    SELECT item_id, correct, (sum(correct) OVER student - sum(correct) OVER pair)
        / nullif(count(*) OVER student - count(*) OVER pair, 0) AS rest
    FROM links
    WINDOW student AS (PARTITION BY user_id), pair AS (PARTITION BY user_id, item_id)
)
SELECT item_id, count(*) AS n_rows, avg(correct) AS answer_rate, avg(rest) AS mean_rest_rate,
    CASE WHEN min(correct) = max(correct) OR min(rest) = max(rest) THEN NULL
        WHEN abs(corr(correct, rest)) < 1e-9 THEN 0 ELSE corr(correct, rest) END AS discrimination
FROM rested
WHERE rest IS NOT NULL
GROUP BY item_id
