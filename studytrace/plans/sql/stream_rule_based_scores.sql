-- Each delivery scored by its question's training rate.
WITH training AS (
    SELECT * FROM train_attempts WHERE correct IN (0, 1)
), items AS (
    SELECT item_id, count(*) AS n, avg(correct) AS rate FROM training GROUP BY item_id
)
SELECT DISTINCT delivery_id, attempt_id,
    coalesce(rate, (SELECT avg(correct) FROM training)) AS score, rate IS NULL AS is_fallback
FROM attempt_feed LEFT JOIN items USING (item_id)
