-- The training log with the feed's current versions upserted.
WITH delivered AS (
    SELECT attempt_id, user_id, item_id, test_id, correct, ts, tag
    FROM attempt_feed
    QUALIFY row_number() OVER (PARTITION BY attempt_id ORDER BY delivery_id DESC) = 1
)
SELECT *, 'kept' AS origin FROM train_attempts ANTI JOIN delivered USING (attempt_id)
UNION ALL
SELECT *, if(attempt_id IN (SELECT attempt_id FROM train_attempts), 'updated', 'inserted')
FROM delivered
