-- Each model's accuracy per day.
WITH scored AS (
    SELECT DISTINCT * FROM model_scores JOIN holdout_attempts USING (attempt_id)
    WHERE score BETWEEN 0 AND 1 AND NOT isnan(score) AND correct IN (0, 1)
)
SELECT model_name, ts::DATE AS day, count(*) AS n_scored, avg(score) AS mean_score,
    avg(correct) AS answer_rate, avg(((score >= 0.5) = (correct = 1))::INT) AS accuracy
FROM scored
WHERE ts IS NOT NULL
GROUP BY ALL
