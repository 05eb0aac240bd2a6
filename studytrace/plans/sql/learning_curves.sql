-- Every attempt's position, cumulative and rolling rates, and elapsed time.
SELECT attempt_id, user_id, row_number() OVER history - 1 AS position,
    sum((correct IS NOT DISTINCT FROM 1)::INT) OVER history::BIGINT AS cum_correct,
    avg((correct IS NOT DISTINCT FROM 1)::INT) OVER history AS cum_rate,
    if(count(correct) OVER last_70 = 70, avg((correct = 1)::INT) OVER last_70, NULL)
        AS rate_70,
    if(count(correct) OVER last_100 = 100, avg((correct = 1)::INT) OVER last_100, NULL)
        AS rate_100,
    if(count(correct) OVER last_120 = 120, avg((correct = 1)::INT) OVER last_120, NULL)
        AS rate_120,
    coalesce((epoch_us(ts) - epoch_us(lag(ts) OVER history)) / 1e6, 0) AS elapsed
FROM train_attempts
WHERE correct IS DISTINCT FROM -1 AND user_id IS NOT NULL
WINDOW history AS (PARTITION BY user_id ORDER BY ts NULLS LAST, attempt_id),
    last_70 AS (history ROWS 69 PRECEDING),
    last_100 AS (history ROWS 99 PRECEDING),
    last_120 AS (history ROWS 119 PRECEDING)
