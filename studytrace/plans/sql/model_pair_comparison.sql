-- The AUROCs of every two models on their shared attempts, from each attempt's placements.
WITH scored AS (
    SELECT DISTINCT attempt_id, model_name, score, correct AS label
    FROM model_scores JOIN holdout_attempts USING (attempt_id)
    WHERE score BETWEEN 0 AND 1 AND correct IN (0, 1)
), shared AS (
    SELECT a.model_name AS model_a, b.model_name AS model_b, attempt_id, label,
        a.score AS score_a, b.score AS score_b
    FROM scored AS a JOIN scored AS b USING (attempt_id, label)
    WHERE a.model_name < b.model_name
), placed AS (
    SELECT own.model_a, own.model_b, own.label, own.score_a, own.score_b,
        avg(0.5 + (own.label - 0.5) * sign(own.score_a - other.score_a)) AS placement_a,
        avg(0.5 + (own.label - 0.5) * sign(own.score_b - other.score_b)) AS placement_b
    FROM shared AS own LEFT JOIN shared AS other
        ON own.model_a = other.model_a AND own.model_b = other.model_b
        AND own.label = 1 - other.label
    GROUP BY own.model_a, own.model_b, own.attempt_id, own.label, own.score_a, own.score_b
)
SELECT model_a, model_b, count(*) AS n_shared,
    count(*) FILTER ((score_a >= 0.5) <> (score_b >= 0.5)) AS n_disagree,
    avg(placement_a) FILTER (label = 1) AS auroc_a,
    avg(placement_b) FILTER (label = 1) AS auroc_b,
    sqrt(
        var_samp(placement_a - placement_b) FILTER (label = 1) / count(*) FILTER (label = 1)
        + var_samp(placement_a - placement_b) FILTER (label = 0) / count(*) FILTER (label = 0)
    ) AS std_error
FROM placed
GROUP BY model_a, model_b
