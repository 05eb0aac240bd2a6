-- The Theil-Sen line by its definition, from the slopes of all pairs.
WITH answered AS (
    SELECT *, (correct IS NOT DISTINCT FROM 1)::INT AS is_right
    FROM train_attempts WHERE correct IS DISTINCT FROM -1
), points AS (
    SELECT 'user' AS entity, count(item_id) AS x, sum(is_right) / count(*) AS y
    FROM answered WHERE user_id IS NOT NULL GROUP BY user_id
    UNION ALL
    SELECT 'tag', count(user_id), sum(is_right) / count(*)
    FROM answered WHERE tag IS NOT NULL GROUP BY tag
), slopes AS (
    SELECT a.entity, (b.y - a.y) / (b.x - a.x) AS slope
    FROM points a JOIN points b ON a.entity = b.entity AND a.x < b.x
), pairs AS (
    SELECT entity, count(*) AS n_pairs, median(slope) AS middle, sum(sign(slope)) AS score,
        list(slope ORDER BY slope) AS ranked
    FROM slopes GROUP BY entity
), tied AS (
    SELECT *, count(*) OVER (PARTITION BY entity) AS n,
        count(*) OVER (PARTITION BY entity, x) AS tx, count(*) OVER (PARTITION BY entity, y) AS ty
    FROM points
), sums AS (
    SELECT entity, count(*) AS n_points, median(y - middle * x) AS intercept,
        sum(n - ty) / 2 AS differ_in_y,
        1.959963984540054 * sqrt(greatest(
            sum((n - 1) * (2 * n + 5) - (tx - 1) * (2 * tx + 5) - (ty - 1) * (2 * ty + 5)), 0
        ) / 18) AS margin
    FROM tied LEFT JOIN (SELECT entity, middle FROM pairs) USING (entity) GROUP BY entity
)
SELECT entity, coalesce(n_points, 0) AS n_points, coalesce(pairs.n_pairs, 0) AS n_pairs,
    middle AS slope, intercept,
    ranked[greatest(round((pairs.n_pairs - margin) / 2), 1)::BIGINT] AS slope_low,
    ranked[least(round((pairs.n_pairs + margin) / 2) + 1, pairs.n_pairs)::BIGINT] AS slope_high,
    score / nullif(sqrt(pairs.n_pairs * differ_in_y), 0) AS kendall_tau
FROM (VALUES ('user'), ('tag')) entities(entity)
LEFT JOIN sums USING (entity) LEFT JOIN pairs USING (entity)
