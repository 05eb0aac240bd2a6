-- The pairs whose question id doesn't embed the paper id.
SELECT item_id, test_id, substr(item_id, 2, 6) AS item_part,
    substr(test_id, 2, 3) || substr(test_id, 8) AS test_part,
    count(*) AS n_rows, min(attempt_id) AS first_attempt_id
FROM train_attempts
WHERE item_part <> test_part
GROUP BY item_id, test_id
