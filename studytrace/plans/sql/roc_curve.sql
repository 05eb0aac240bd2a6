-- Each model's confusion counts and rates at every threshold.
WITH scored AS (
    SELECT DISTINCT * FROM model_scores JOIN holdout_attempts USING (attempt_id)
    WHERE score BETWEEN 0 AND 1 AND NOT isnan(score) AND correct IN (0, 1)
), counts AS (
    SELECT DISTINCT model_name, score AS threshold,
        sum(correct) OVER from_top::BIGINT AS n_true_pos,
        sum(1 - correct) OVER from_top::BIGINT AS n_false_pos,
        sum(correct) OVER model::BIGINT AS n_right,
        sum(1 - correct) OVER model::BIGINT AS n_wrong
    FROM scored
    WINDOW model AS (PARTITION BY model_name), from_top AS (model ORDER BY score DESC)
)
SELECT model_name, threshold, n_true_pos, n_false_pos,
    n_true_pos / nullif(n_right, 0) AS tpr, n_false_pos / nullif(n_wrong, 0) AS fpr,
    (n_true_pos + n_wrong - n_false_pos) / (n_right + n_wrong) AS accuracy
FROM counts
