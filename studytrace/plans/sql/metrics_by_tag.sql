-- AUROC and accuracy per model and tag.
WITH scored AS (
    SELECT DISTINCT * FROM model_scores JOIN holdout_attempts USING (attempt_id)
    WHERE score BETWEEN 0 AND 1 AND NOT isnan(score) AND correct IN (0, 1)
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name, tag ORDER BY score)
        + (count(*) OVER (PARTITION BY model_name, tag, score) - 1) / 2 AS mid_rank
    FROM scored
)
SELECT model_name, tag, count(*) AS n_scored, avg(correct) AS answer_rate,
    (sum(mid_rank * correct) - sum(correct) * (sum(correct) + 1) / 2)
        / nullif(sum(correct) * sum(1 - correct), 0) AS auroc,
    avg(((score >= 0.5) = (correct = 1))::INT) AS accuracy
FROM ranked
WHERE tag IS NOT NULL
GROUP BY model_name, tag
