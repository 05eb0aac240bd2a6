-- Rate densities of the tags on either side of the mean attempts.
WITH tags AS (
    SELECT tag, count(user_id) AS n_attempts,
        avg((correct IS NOT DISTINCT FROM 1)::INT) AS answer_rate
    FROM train_attempts
    WHERE correct IS DISTINCT FROM -1 AND tag IS NOT NULL
    GROUP BY tag
), points AS (
    SELECT if(n_attempts >= avg(n_attempts) OVER (), 'high', 'low') AS grp,
        15 AS k, answer_rate AS x
    FROM tags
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
SELECT grp AS cohort, bin, lo, hi, n AS n_tags, n / (size * (hi - lo)) AS density FROM counted
