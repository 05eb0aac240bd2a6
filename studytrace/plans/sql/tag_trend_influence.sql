-- Each tag's leverage, and the slope of the line through the other tags.
WITH tags AS (
    SELECT tag, count(user_id) AS n_attempts,
        avg((correct IS NOT DISTINCT FROM 1)::INT) AS answer_rate
    FROM train_attempts
    WHERE correct IS DISTINCT FROM -1 AND tag IS NOT NULL
    GROUP BY tag
), centred AS (
    SELECT *, power(n_attempts - avg(n_attempts) OVER (), 2) AS square FROM tags
)
SELECT tag, n_attempts, answer_rate,
    1 / count(*) OVER () + square / nullif(sum(square) OVER (), 0) AS leverage,
    if(min(n_attempts) OVER rest < max(n_attempts) OVER rest,
        regr_slope(answer_rate, n_attempts) OVER rest, NULL) AS slope_without
FROM centred
WINDOW rest AS (
    ORDER BY tag ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)
