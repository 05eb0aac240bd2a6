-- A row of shown says where a frequent pattern first ends in one student's history.
WITH RECURSIVE mistakes AS (
    SELECT user_id, tag,
        row_number() OVER (PARTITION BY user_id ORDER BY ts NULLS LAST, attempt_id) AS place
    FROM train_attempts
    WHERE correct = 0 AND user_id IS NOT NULL AND tag IS NOT NULL
), linked AS (
    SELECT *, lag(place, 1, 0) OVER (PARTITION BY user_id, tag ORDER BY place) AS place_before
    FROM mistakes
), shown (tags, user_id, place, n_users, n_stem, n_students) AS (
    SELECT []::INTEGER[], user_id, 0::BIGINT, count(*) OVER (), count(*) OVER (), count(*) OVER ()
    FROM mistakes
    WHERE place = 1
    UNION ALL
    SELECT list_append(stem.tags, step.tag), stem.user_id, step.place,
        count(*) OVER (PARTITION BY stem.tags, step.tag) AS n_showing, stem.n_users, stem.n_students
    FROM shown AS stem
    JOIN linked AS step
        ON step.user_id = stem.user_id AND stem.place BETWEEN step.place_before AND step.place - 1
    QUALIFY n_showing >= 20 AND 100 * n_showing >= 2 * stem.n_students
)
SELECT DISTINCT array_to_string(tags, ',') AS pattern, len(tags)::INTEGER AS n_steps, n_users,
    n_users / n_stem AS confidence
FROM shown
WHERE len(tags) > 0
