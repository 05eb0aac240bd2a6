-- Time, level, calendar and retry features of each attempt.
WITH attempts AS (
    SELECT *, coalesce((epoch_us(ts) - epoch_us(lag(ts) OVER history)) / 1e6, 0) AS time_sec,
        avg((correct IS NOT DISTINCT FROM 1)::INT) OVER (PARTITION BY user_id) AS user_lvl,
        row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts NULLS LAST, attempt_id) AS nth
    FROM train_attempts
    WHERE correct IS DISTINCT FROM -1 AND user_id IS NOT NULL
    WINDOW history AS (PARTITION BY user_id ORDER BY ts NULLS LAST, attempt_id)
), papers AS (
    SELECT test_id, avg((correct IS NOT DISTINCT FROM 1)::INT) AS rate
    FROM attempts
    WHERE test_id IS NOT NULL
    GROUP BY test_id
), quartile_edges AS (
    SELECT step, xs[rank + 1] + fraction * (coalesce(xs[rank + 2], 0) - xs[rank + 1]) AS edge
    FROM (
        SELECT *, step * (len(xs) - 1) // 4 AS rank, step * (len(xs) - 1) % 4 / 4 AS fraction
        FROM (
            SELECT list(time_sec::DOUBLE ORDER BY time_sec) AS xs, unnest(range(5)) AS step
            FROM attempts WHERE time_sec > 5
        )
        WHERE xs IS NOT NULL
    )
), quartiles AS (
    SELECT step::INT AS quartile, lag(edge) OVER (ORDER BY step) AS lo, edge AS hi
    FROM quartile_edges
    QUALIFY step > 0
), quintile_edges AS (
    SELECT step, xs[rank + 1] + fraction * (coalesce(xs[rank + 2], 0) - xs[rank + 1]) AS edge
    FROM (
        SELECT *, step * (len(xs) - 1) // 5 AS rank, step * (len(xs) - 1) % 5 / 5 AS fraction
        FROM (
            SELECT list(rate::DOUBLE ORDER BY rate) AS xs, unnest(range(6)) AS step
            FROM papers
        )
        WHERE xs IS NOT NULL
    )
), quintiles AS (
    SELECT step::INT AS quintile, lag(edge) OVER (ORDER BY step) AS lo, edge AS hi
    FROM quintile_edges
    QUALIFY step > 0
)
SELECT attempt_id, user_id, correct, time_sec,
    if(time_sec > 5, (SELECT min(quartile) FROM quartiles WHERE hi >= time_sec), 0) AS time_class,
    user_lvl, (SELECT min(quintile) FROM quintiles WHERE hi >= rate) AS test_lvl_cat,
    (isodow(ts) - 1)::INT AS wday, month(ts)::INT AS month_no,
    (item_id IS NOT NULL AND nth > 1)::INT AS retry
FROM attempts LEFT JOIN papers USING (test_id)
