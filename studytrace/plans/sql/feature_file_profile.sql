-- Every column of the feature files, with a summary of its numbers and a preview.
WITH split_lines AS (
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(?:(?:"(?:[^"]|"")*"|[^",][^,]*|),)*')
        THEN [
            if(f LIKE '"%', replace(f[2:-3], '""', '"'), f[:-2])
            FOR f IN regexp_extract_all(line_text || ',', '(?:"(?:[^"]|"")*"|[^",][^,]*|),')
        ] END AS fields
    FROM feature_lines
), headers AS (
    SELECT file_name, fields AS header FROM split_lines WHERE line_no = 1 AND line_text <> ''
), records AS (
    SELECT line_id, header, fields,
        least(row_number() OVER (ORDER BY line_id), row_number() OVER (ORDER BY line_id DESC)) <= 5
            AS is_shown
    FROM split_lines JOIN headers USING (file_name)
    WHERE line_no <> 1 AND line_text <> '' AND len(fields) = len(header)
), declared AS (
    SELECT DISTINCT unnest(header) AS column_name FROM headers
), cells AS (
    SELECT line_id, is_shown, column_name,
        nullif(fields[list_position(header, column_name)], '') AS cell,
        CASE WHEN regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END AS number
    FROM records CROSS JOIN declared
), labels AS (
    SELECT line_id, number AS label FROM cells WHERE column_name = 'answerCode' AND number IN (0, 1)
)
SELECT column_name, count(DISTINCT cell) AS n_distinct, count(number) AS n_numbers,
    min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value,
    CASE WHEN count(DISTINCT number) FILTER (label NOTNULL) > 1
        AND count(DISTINCT label) FILTER (number NOTNULL) > 1
        THEN if(abs(corr(number, label)) < 1e-9, 0, corr(number, label)) END AS label_corr,
    coalesce(list(cell ORDER BY line_id) FILTER (is_shown), []) AS preview
FROM declared LEFT JOIN cells USING (column_name) LEFT JOIN labels USING (line_id)
GROUP BY column_name
