-- How well the rolling rate of each size foretells a student's next answer.
WITH history AS (
    SELECT user_id, row_number() OVER in_time AS n, lead(correct) OVER in_time AS next_answer,
        count(correct) OVER in_time AS n_answered,
        count(*) FILTER (correct = 1) OVER in_time AS n_right
    FROM train_attempts
    WHERE user_id IS NOT NULL AND correct IS DISTINCT FROM -1
    WINDOW in_time AS (PARTITION BY user_id ORDER BY ts NULLS LAST, attempt_id)
), sizes AS (
    SELECT unnest([30, 70, 100, 120]) AS window_size
), rates AS (
    SELECT window_size, history.user_id, history.next_answer,
        (history.n_right - coalesce(earlier.n_right, 0)) / window_size AS rate,
        history.next_answer IN (0, 1)
            AND count(*) OVER (PARTITION BY history.user_id, history.n) = 4 AS is_compared
    FROM history CROSS JOIN sizes
    LEFT JOIN history AS earlier
        ON earlier.user_id = history.user_id AND earlier.n = history.n - window_size
    WHERE history.n_answered - coalesce(earlier.n_answered, 0) = window_size
)
SELECT window_size, count(rate) AS n_rates, count(DISTINCT user_id) AS n_users,
    count(*) FILTER (is_compared) AS n_compared,
    avg((rate - next_answer) ** 2) FILTER (is_compared) AS mean_squared_error,
    avg(((rate >= 0.5) = (next_answer = 1))::INT) FILTER (is_compared) AS accuracy
FROM sizes LEFT JOIN rates USING (window_size)
GROUP BY window_size
