-- The prefixes of question ids and the fillers of paper ids.
SELECT 'item_prefix' AS kind, substr(item_id, 1, 1) AS segment, count(*) AS n_rows
FROM train_attempts WHERE item_id IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'test_filler', substr(test_id, 5, 3), count(*)
FROM train_attempts WHERE test_id IS NOT NULL GROUP BY 2
