-- A tenth of the documents of 20 words or more, drawn by the importance of their hashed words.
WITH words AS (
    SELECT doc_id, is_target, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    )) AS word
    FROM (SELECT doc_id, false AS is_target, text FROM documents
        UNION ALL SELECT NULL, true, text FROM benchmark)
), checksums AS (
    -- CRC-32, bit by bit: 3988292384 is its reversed polynomial.
    SELECT word, xor(4294967295, list_reduce(
        list_transform(regexp_extract_all(hex(word), '..'), lambda pair: ('0x' || pair)::BIGINT),
        lambda crc, byte: list_reduce(
            range(8), lambda c, step: xor(c >> 1, (c & 1) * 3988292384), xor(crc, byte)
        ),
        4294967295
    )) % 10000 AS bucket
    FROM (SELECT DISTINCT word FROM words)
), counts AS (
    SELECT bucket, count(*) FILTER (NOT is_target)::DOUBLE AS s,
        count(*) FILTER (is_target)::DOUBLE AS t
    FROM words JOIN checksums USING (word) GROUP BY bucket
), gains AS (
    SELECT bucket, floor(1000 * ln(
        (t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000))
    ))::BIGINT AS gain
    FROM counts
), weighed AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(sum(gain), 0)::BIGINT AS weight,
        ('0x' || sha256('2024:' || doc_id)[:8])::BIGINT::DOUBLE AS h
    FROM documents
    LEFT JOIN (FROM words JOIN checksums USING (word) JOIN gains USING (bucket)) USING (doc_id)
    GROUP BY doc_id
), scored AS (
    SELECT *, weight + floor(-1000 * ln(-ln((h + 0.5) / 4294967296)))::BIGINT AS score,
        n_features >= 20 AS is_eligible
    FROM weighed
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY is_eligible ORDER BY score DESC, doc_id) AS place,
        count(*) OVER (PARTITION BY is_eligible) // 10 AS n_drawn
    FROM scored
)
SELECT doc_id, n_features, weight, score, if(is_eligible AND place <= n_drawn, place, NULL) AS rank
FROM ranked
