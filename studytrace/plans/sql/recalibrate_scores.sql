-- The best rising fit is the slope of the lower convex hull of right answers against examples.
-- Each step of the hull goes to the point that it reaches with the least slope.
WITH RECURSIVE scored AS (
    SELECT DISTINCT model_name, attempt_id, score,
        CASE WHEN correct IN (0, 1) THEN correct END AS answer
    FROM model_scores LEFT JOIN holdout_attempts USING (attempt_id)
    WHERE score BETWEEN 0 AND 1
), points AS (
    SELECT DISTINCT model_name, score, count(*) OVER so_far AS n_rows,
        (sum(answer) OVER so_far)::BIGINT AS n_right
    FROM scored
    WHERE answer IS NOT NULL
    WINDOW so_far AS (PARTITION BY model_name ORDER BY score)
), hull (model_name, n_rows, n_right, lo, calibrated) AS (
    SELECT DISTINCT model_name, 0::BIGINT, 0::BIGINT, NULL::DOUBLE, NULL::DOUBLE FROM points
    UNION ALL
    SELECT hull.model_name, points.n_rows, points.n_right,
        if(hull.n_rows = 0, 0, min(score) OVER (PARTITION BY hull.model_name)),
        (points.n_right - hull.n_right) / (points.n_rows - hull.n_rows) AS slope
    FROM hull JOIN points ON points.model_name = hull.model_name AND points.n_rows > hull.n_rows
    QUALIFY row_number() OVER (PARTITION BY hull.model_name ORDER BY slope, points.n_rows DESC) = 1
)
SELECT scored.model_name, attempt_id, score, answer IS NOT NULL AS is_example, calibrated
FROM scored
ASOF LEFT JOIN (FROM hull WHERE lo IS NOT NULL) AS steps
    ON steps.model_name = scored.model_name AND score >= lo
