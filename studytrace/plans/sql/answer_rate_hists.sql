-- Histograms of the answer rates of students, questions and papers.
WITH kept AS (
    SELECT *, (correct IS NOT DISTINCT FROM 1)::INT AS is_right
    FROM train_attempts
    WHERE correct IS DISTINCT FROM -1
), entities AS (
    SELECT 'user' AS entity, count(item_id) AS n_attempts, avg(is_right) AS answer_rate
    FROM kept WHERE user_id IS NOT NULL GROUP BY user_id
    UNION ALL
    SELECT 'item' AS entity, count(user_id) AS n_attempts, avg(is_right) AS answer_rate
    FROM kept WHERE item_id IS NOT NULL GROUP BY item_id
    UNION ALL
    SELECT 'paper' AS entity, count(user_id) AS n_attempts, avg(is_right) AS answer_rate
    FROM kept WHERE test_id IS NOT NULL GROUP BY test_id
), points AS (
    SELECT entity AS grp, if(entity = 'user', 30, 20) AS k, answer_rate AS x FROM entities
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
SELECT grp AS entity, bin, lo, hi, n AS n_groups, mean AS mean_rate FROM counted
