-- Each student's component, found by passing on the smallest id until nothing changes.
WITH RECURSIVE links AS (
    SELECT * FROM train_attempts
    WHERE correct IN (0, 1) AND user_id IS NOT NULL AND item_id IS NOT NULL
), edges AS (
    SELECT DISTINCT user_id, item_id FROM links
), labels(user_id, component) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, user_id FROM edges
    UNION ALL
    SELECT user_id, min(offer)
    FROM (
        SELECT item_id, min(component) AS offer
        FROM labels JOIN edges USING (user_id)
        GROUP BY item_id
    )
    JOIN edges USING (item_id)
    JOIN recurring.labels USING (user_id)
    WHERE offer < component
    GROUP BY user_id
), sizes AS (
    SELECT component, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items
    FROM labels JOIN edges USING (user_id)
    GROUP BY component
)
SELECT user_id, component, n_users, n_items FROM labels JOIN sizes USING (component)
