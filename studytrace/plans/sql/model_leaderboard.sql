-- The models ranked by AUROC, which is found by the rank-sum formula.
WITH scored AS (
    SELECT DISTINCT * FROM model_scores JOIN holdout_attempts USING (attempt_id)
    WHERE score BETWEEN 0 AND 1 AND NOT isnan(score) AND correct IN (0, 1)
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name ORDER BY score)
        + (count(*) OVER (PARTITION BY model_name, score) - 1) / 2 AS mid_rank
    FROM scored
), figures AS (
    SELECT model_name, count(*) AS n_scored, count(*) FILTER (correct = 1) AS n_correct,
        (sum(mid_rank * correct) - sum(correct) * (sum(correct) + 1) / 2)
            / nullif(sum(correct) * sum(1 - correct), 0) AS auroc,
        avg(((score >= 0.5) = (correct = 1))::INT) AS accuracy
    FROM ranked
    GROUP BY model_name
)
SELECT *, if(auroc IS NULL, NULL, rank() OVER (ORDER BY auroc DESC NULLS LAST))::INT AS place
FROM figures
