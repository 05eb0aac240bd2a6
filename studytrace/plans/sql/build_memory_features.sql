-- Each attempt with the student's earlier answers, overall and on its tag.
WITH logs AS (
    SELECT 'train' AS split, * FROM train_attempts
    UNION ALL
    SELECT 'holdout', * FROM holdout_attempts
), attempts AS (
    SELECT *, if(correct IN (0, 1), correct, NULL) AS label FROM logs WHERE user_id IS NOT NULL
)
SELECT split, attempt_id, user_id, tag, label,
    count(label) OVER earlier AS prior_n,
    coalesce(sum(label) OVER earlier, 0)::BIGINT AS prior_correct,
    avg(label) OVER earlier AS prior_rate,
    if(tag IS NULL, NULL, count(label) OVER on_tag) AS tag_prior_n,
    if(tag IS NULL, NULL, coalesce(sum(label) OVER on_tag, 0))::BIGINT AS tag_prior_correct,
    if(tag IS NULL, NULL, avg(label) OVER on_tag) AS tag_prior_rate
FROM attempts
WINDOW earlier AS (
    PARTITION BY user_id ORDER BY ts NULLS LAST, split DESC, attempt_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
), on_tag AS (
    PARTITION BY user_id, tag ORDER BY ts NULLS LAST, split DESC, attempt_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
