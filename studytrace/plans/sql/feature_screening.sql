-- Each feature's correlation with the answer, and its AUROC by the rank-sum formula.
WITH scored AS (
    SELECT feature, score::DOUBLE AS score, correct
    FROM (
        UNPIVOT feature_rows ON time_sec, time_class, user_lvl, test_lvl_cat, wday, month_no, retry
        INTO NAME feature VALUE score
    )
    WHERE correct IN (0, 1) AND isfinite(score)
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY score)
        + (count(*) OVER (PARTITION BY feature, score) - 1) / 2 AS mid_rank
    FROM scored
), features AS (
    SELECT unnest(
        ['time_sec', 'time_class', 'user_lvl', 'test_lvl_cat', 'wday', 'month_no', 'retry']
    ) AS feature
)
SELECT feature, count(score) AS n_rows,
    if(min(score) < max(score) AND min(correct) < max(correct), corr(score, correct), NULL) AS corr,
    (sum(mid_rank * correct) - sum(correct) * (sum(correct) + 1) / 2)
        / nullif(sum(correct) * sum(1 - correct), 0) AS auroc
FROM features LEFT JOIN ranked USING (feature)
GROUP BY feature
