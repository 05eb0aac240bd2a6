-- How everybody had fared on each attempt's question, paper and tag at earlier times.
WITH attempts AS (
    SELECT *, if(correct IN (0, 1), correct, NULL) AS label FROM train_attempts
)
SELECT attempt_id,
    if(ts IS NULL OR item_id IS NULL, NULL, count(label) OVER by_item) AS item_prior_n,
    if(ts IS NULL OR item_id IS NULL, NULL, avg(label) OVER by_item) AS item_prior_rate,
    if(ts IS NULL OR test_id IS NULL, NULL, count(label) OVER by_test) AS test_prior_n,
    if(ts IS NULL OR test_id IS NULL, NULL, avg(label) OVER by_test) AS test_prior_rate,
    if(ts IS NULL OR tag IS NULL, NULL, count(label) OVER by_tag) AS tag_prior_n,
    if(ts IS NULL OR tag IS NULL, NULL, avg(label) OVER by_tag) AS tag_prior_rate
FROM attempts
WINDOW by_item AS (
    PARTITION BY item_id ORDER BY epoch_us(ts) NULLS LAST
    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
), by_test AS (
    PARTITION BY test_id ORDER BY epoch_us(ts) NULLS LAST
    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
), by_tag AS (
    PARTITION BY tag ORDER BY epoch_us(ts) NULLS LAST
    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
