-- Summary statistics of attempts and rates for each kind of entity.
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
    UNION ALL
    SELECT 'tag' AS entity, count(user_id) AS n_attempts, avg(is_right) AS answer_rate
    FROM kept WHERE tag IS NOT NULL GROUP BY tag
), measures AS (
    SELECT entity, 'attempts' AS measure, n_attempts::DOUBLE AS x FROM entities
    UNION ALL
    SELECT entity, 'rate', answer_rate FROM entities
    UNION ALL
    SELECT entity, unnest(['attempts', 'rate']), NULL
    FROM unnest(['user', 'item', 'paper', 'tag']) AS kinds(entity)
)
SELECT entity, measure, count(x) AS n_groups, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
    quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
    max(x) AS max
FROM measures
GROUP BY entity, measure
