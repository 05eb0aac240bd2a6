-- Each model's mean score and answer rate in ten bins of the score.
WITH scored AS (
    SELECT DISTINCT * FROM model_scores JOIN holdout_attempts USING (attempt_id)
    WHERE score BETWEEN 0 AND 1 AND NOT isnan(score) AND correct IN (0, 1)
)
SELECT model_name, least(floor(score * 10) + 1, 10)::INT AS bin, count(*) AS n_scored,
    avg(score) AS mean_score, avg(correct) AS answer_rate
FROM scored
GROUP BY ALL
