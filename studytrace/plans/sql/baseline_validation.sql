-- The rule-based model's quality on each student's last known answer.
WITH flagged AS (
    SELECT *, coalesce(correct IN (0, 1), false) AND user_id IS NOT NULL AND row_number() OVER (
        PARTITION BY user_id, correct IN (0, 1) ORDER BY ts DESC NULLS FIRST, attempt_id DESC
    ) = 1 AS is_target
    FROM train_attempts
), training AS (
    SELECT * FROM flagged WHERE correct IN (0, 1) AND NOT is_target
), scored AS (
    SELECT correct, rate, coalesce(rate, (SELECT avg(correct) FROM training), 0.5) AS score
    FROM flagged
    LEFT JOIN (SELECT item_id, avg(correct) AS rate FROM training GROUP BY item_id) USING (item_id)
    WHERE is_target
), ranked AS (
    SELECT *, rank() OVER (ORDER BY score)
        + (count(*) OVER (PARTITION BY score) - 1) / 2 AS mid_rank
    FROM scored
)
SELECT (SELECT count(*) FROM training) AS n_train, count(*) AS n_targets,
    count(*) FILTER (rate IS NULL) AS n_unseen,
    (sum(mid_rank * correct) - sum(correct) * (sum(correct) + 1) / 2)
        / nullif(sum(correct) * sum(1 - correct), 0) AS auroc,
    avg(((score >= 0.5) = (correct = 1))::INT) AS accuracy
FROM ranked
