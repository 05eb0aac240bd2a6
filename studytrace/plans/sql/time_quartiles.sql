-- Every time above five seconds with its quartile.
WITH timed AS (
    SELECT * FROM feature_rows WHERE isfinite(time_sec) AND time_sec > 5
), quartile_edges AS (
    SELECT step, xs[rank + 1] + fraction * (coalesce(xs[rank + 2], 0) - xs[rank + 1]) AS edge
    FROM (
        SELECT *, step * (len(xs) - 1) // 4 AS rank, step * (len(xs) - 1) % 4 / 4 AS fraction
        FROM (
            SELECT list(time_sec::DOUBLE ORDER BY time_sec) AS xs, unnest(range(5)) AS step
            FROM timed
        )
        WHERE xs IS NOT NULL
    )
), quartiles AS (
    SELECT step::INT AS quartile, lag(edge) OVER (ORDER BY step) AS lo, edge AS hi
    FROM quartile_edges
    QUALIFY step > 0
)
SELECT row_id, time_sec, quartile, lo, hi
FROM timed JOIN quartiles ON time_sec <= hi AND (time_sec > lo OR quartile = 1)
