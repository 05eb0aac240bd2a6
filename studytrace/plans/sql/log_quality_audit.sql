-- The rows of each log that break each rule.
WITH logs AS (
    SELECT 'train' AS split, * FROM train_attempts
    UNION ALL
    SELECT 'holdout', * FROM holdout_attempts
), context AS (
    SELECT *, count(DISTINCT tag) OVER (PARTITION BY split, item_id) AS n_tags,
        row_number() OVER (
            PARTITION BY split, user_id, item_id, test_id, correct, ts, tag ORDER BY attempt_id
        ) AS copy,
        max(ts) OVER (PARTITION BY split, user_id ORDER BY attempt_id) AS latest_ts
    FROM logs
), counts AS (
    SELECT split,
        count(attempt_id) FILTER (user_id IS NULL) AS null_user_id,
        count(attempt_id) FILTER (item_id IS NULL) AS null_item_id,
        count(attempt_id) FILTER (test_id IS NULL) AS null_test_id,
        count(attempt_id) FILTER (correct IS NULL) AS null_correct,
        count(attempt_id) FILTER (ts IS NULL) AS null_ts,
        count(attempt_id) FILTER (tag IS NULL) AS null_tag,
        count(attempt_id) FILTER (correct NOT IN (-1, 0, 1)) AS bad_correct,
        count(attempt_id) FILTER (NOT regexp_full_match(item_id, 'A[0-9]{9}')) AS bad_item_id,
        count(attempt_id) FILTER (NOT regexp_full_match(test_id, 'A[0-9]{9}')) AS bad_test_id,
        count(attempt_id) FILTER (item_id IS NOT NULL AND n_tags > 1) AS tag_conflict,
        count(attempt_id) FILTER (copy > 1) AS repeated,
        count(attempt_id) FILTER (user_id IS NOT NULL AND latest_ts > ts) AS late
    FROM unnest(['train', 'holdout']) AS splits(split) LEFT JOIN context USING (split)
    GROUP BY split
)
SELECT * FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE split) INTO NAME rule VALUE n_rows)
