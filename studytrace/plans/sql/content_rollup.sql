-- Usage and answer rate per paper, per paper group and overall.
WITH levels AS (
    SELECT *, unnest(['paper', 'group', 'all']) AS level,
        unnest([test_id, substr(test_id, 2, 3), 'all']) AS name
    FROM train_attempts
    WHERE correct IS DISTINCT FROM -1 AND test_id IS NOT NULL
)
SELECT level, name, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
    count(DISTINCT item_id) AS n_items, avg((correct IS NOT DISTINCT FROM 1)::INT) AS answer_rate
FROM levels
GROUP BY level, name
