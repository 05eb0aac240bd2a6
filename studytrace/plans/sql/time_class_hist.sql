-- The histogram of the time classes.
WITH points AS (
    SELECT 'all' AS grp, 10 AS k, time_class::DOUBLE AS x
    FROM feature_rows
    WHERE time_class IS NOT NULL
), ranges AS (
    SELECT grp, k, count(*) AS size, avg(x) AS mean,
        min(x) - if(min(x) = max(x), 0.5, 0) AS low, max(x) + if(min(x) = max(x), 0.5, 0) AS high
    FROM points
    GROUP BY grp, k
), bins AS (
    SELECT *, low + (bin - 1) * ((high - low) / k) AS lo,
        if(bin = k, high, low + bin * ((high - low) / k)) AS hi
    FROM (SELECT *, unnest(range(1, k + 1))::INT AS bin FROM ranges)
), counted AS (
    SELECT grp, bin, lo, hi, size, mean, count(*) FILTER (x >= lo AND (x < hi OR bin = k)) AS n
    FROM bins JOIN points USING (grp, k)
    GROUP BY ALL
)
SELECT bin, lo, hi, n AS n_rows FROM counted
