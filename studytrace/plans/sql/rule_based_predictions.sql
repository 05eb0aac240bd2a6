-- Each withheld answer predicted from its question's training rate.
WITH training AS (
    SELECT * FROM train_attempts WHERE correct IN (0, 1)
), items AS (
    SELECT item_id, count(*) AS n, avg(correct) AS rate FROM training GROUP BY item_id
)
SELECT attempt_id, user_id, item_id, coalesce(n, 0) AS n_seen,
    coalesce(rate, (SELECT avg(correct) FROM training)) AS score,
    (coalesce(rate, (SELECT avg(correct) FROM training)) >= 0.5)::INT AS predicted
FROM holdout_attempts LEFT JOIN items USING (item_id)
WHERE correct = -1
