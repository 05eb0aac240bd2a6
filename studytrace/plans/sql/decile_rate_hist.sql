-- The students' rates within each decile of attempts, on shared automatic bins.
WITH users AS (
    SELECT user_id, count(item_id) AS n_attempts,
        avg((correct IS NOT DISTINCT FROM 1)::INT) AS answer_rate
    FROM train_attempts
    WHERE correct IS DISTINCT FROM -1 AND user_id IS NOT NULL
    GROUP BY user_id
), decile_edges AS (
    SELECT step, xs[rank + 1] + fraction * (coalesce(xs[rank + 2], 0) - xs[rank + 1]) AS edge
    FROM (
        SELECT *, step * (len(xs) - 1) // 10 AS rank, step * (len(xs) - 1) % 10 / 10 AS fraction
        FROM (
            SELECT list(n_attempts::DOUBLE ORDER BY n_attempts) AS xs, unnest(range(11)) AS step
            FROM users
        )
        WHERE xs IS NOT NULL
    )
), deciles AS (
    SELECT step::INT AS decile, lag(edge) OVER (ORDER BY step) AS lo, edge AS hi
    FROM decile_edges
    QUALIFY step > 0
), spread AS (
    SELECT min(answer_rate) AS least_rate, max(answer_rate) AS most_rate,
        most_rate - least_rate AS span, span / (log2(count(*)) + 1) AS sturges,
        quantile_cont(answer_rate, 0.75) - quantile_cont(answer_rate, 0.25) AS iqr,
        if(iqr > 0, least(sturges, 2 * iqr / cbrt(count(*))), sturges) AS width
    FROM users
    HAVING count(*) > 0
), ranges AS (
    SELECT if(span = 0, 1, ceil(span / width))::INT AS k,
        least_rate - if(span = 0, 0.5, 0) AS low, most_rate + if(span = 0, 0.5, 0) AS high
    FROM spread
), bins AS (
    SELECT *, low + (bin - 1) * ((high - low) / k) AS lo,
        if(bin = k, high, low + bin * ((high - low) / k)) AS hi
    FROM (SELECT *, unnest(range(1, k + 1))::INT AS bin FROM ranges)
), members AS (
    SELECT decile, answer_rate
    FROM deciles JOIN users ON n_attempts <= hi AND (n_attempts > lo OR decile = 1)
)
SELECT decile, bin, lo, hi,
    count(*) FILTER (answer_rate >= lo AND (answer_rate < hi OR bin = k)) AS n_users
FROM (SELECT *, unnest((SELECT list(bins) FROM bins), recursive := true) FROM members)
GROUP BY ALL
