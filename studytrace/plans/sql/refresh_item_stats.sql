-- Question statistics before and after the feed, both counted in full.
WITH delivered AS (
    SELECT attempt_id, user_id, item_id, test_id, correct, ts, tag
    FROM attempt_feed
    QUALIFY row_number() OVER (PARTITION BY attempt_id ORDER BY delivery_id DESC) = 1
), merged AS (
    SELECT * FROM train_attempts ANTI JOIN delivered USING (attempt_id)
    UNION ALL
    SELECT * FROM delivered
), stats_before AS (
    SELECT item_id, count(user_id) AS n, avg((correct IS NOT DISTINCT FROM 1)::INT) AS rate
    FROM train_attempts
    WHERE correct IS DISTINCT FROM -1 AND item_id IS NOT NULL
    GROUP BY item_id
), stats_after AS (
    SELECT item_id, count(user_id) AS n, avg((correct IS NOT DISTINCT FROM 1)::INT) AS rate
    FROM merged
    WHERE correct IS DISTINCT FROM -1 AND item_id IS NOT NULL
    GROUP BY item_id
)
SELECT item_id, coalesce(b.n, 0) AS n_before, b.rate AS rate_before,
    coalesce(a.n, 0) AS n_after, a.rate AS rate_after
FROM stats_before b FULL JOIN stats_after a USING (item_id)
