-- Stupid backoff on trigrams, where a document's own n-grams don't count for it.
WITH split AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS c, generate_subscripts(words, 1) AS place FROM split
), ngrams AS (
    SELECT *, lag(c) OVER in_text AS b, lag(c, 2) OVER in_text AS a
    FROM words WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), elsewhere AS (
    SELECT doc_id, place,
        count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS n0,
        count(c) OVER (PARTITION BY c) - count(c) OVER (PARTITION BY doc_id, c) AS n1,
        count(b) OVER (PARTITION BY b, c) - count(b) OVER (PARTITION BY doc_id, b, c) AS n2,
        count(a) OVER (PARTITION BY a, b, c) - count(a) OVER (PARTITION BY doc_id, a, b, c) AS n3
    FROM ngrams
), matched AS (
    SELECT doc_id, place,
        CASE WHEN n3 > 0 THEN 3 WHEN n2 > 0 THEN 2 ELSE 1 END AS length,
        CASE WHEN n3 > 0 THEN n3 / lag(n2) OVER in_text
             WHEN n2 > 0 THEN n2 / lag(n1) OVER in_text
             ELSE (n1 + 1) / (n0 + 1) END AS ratio
    FROM elsewhere WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(place) AS n_words,
    coalesce(sum(ln(ratio) + (least(place, 3) - length) * ln(0.4)), 0) AS log_score,
    exp(-log_score / nullif(n_words, 0)) AS perplexity,
    [count(*) FILTER (length = 1), count(*) FILTER (length = 2), count(*) FILTER (length = 3)]
        AS matches
FROM documents LEFT JOIN matched USING (doc_id)
GROUP BY doc_id
