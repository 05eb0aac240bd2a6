-- The columns of the feature files, with the types that their values fit.
WITH split_lines AS (
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(?:(?:"(?:[^"]|"")*"|[^",][^,]*|),)*')
        THEN [
            if(f LIKE '"%', replace(f[2:-3], '""', '"'), f[:-2])
            FOR f IN regexp_extract_all(line_text || ',', '(?:"(?:[^"]|"")*"|[^",][^,]*|),')
        ] END AS fields
    FROM feature_lines
), headers AS (
    SELECT file_name, fields AS header FROM split_lines WHERE line_no = 1 AND line_text <> ''
), accepted AS (
    SELECT header, fields
    FROM split_lines JOIN headers USING (file_name)
    WHERE line_no <> 1 AND line_text <> '' AND len(fields) = len(header)
), cells AS (
    SELECT column_name, nullif(fields[list_position(header, column_name)], '') AS cell
    FROM (SELECT *, unnest(list_distinct(header)) AS column_name FROM accepted)
), declared AS (
    SELECT column_name, count(*) AS n_files
    FROM (SELECT unnest(list_distinct(header)) AS column_name FROM headers)
    GROUP BY column_name
)
SELECT column_name, CASE
    WHEN count(cell) = 0 THEN 'double'
    WHEN bool_and(regexp_full_match(cell, '-?[0-9]+'))
        AND count(try_cast(cell AS BIGINT)) = count(cell) THEN 'bigint'
    WHEN bool_and(regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
        THEN 'double'
    ELSE 'string' END AS column_type,
    n_files, count(cell) AS n_values, (SELECT count(*) FROM accepted) - count(cell) AS n_missing
FROM declared LEFT JOIN cells USING (column_name)
GROUP BY column_name, n_files
