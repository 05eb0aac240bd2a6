-- Each file's lines by the first reason against loading them.
WITH split_lines AS (
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(?:(?:"(?:[^"]|"")*"|[^",][^,]*|),)*')
        THEN [
            if(f LIKE '"%', replace(f[2:-3], '""', '"'), f[:-2])
            FOR f IN regexp_extract_all(line_text || ',', '(?:"(?:[^"]|"")*"|[^",][^,]*|),')
        ] END AS fields
    FROM log_lines
), headers AS (
    SELECT file_name, fields AS header FROM split_lines WHERE line_no = 1 AND line_text <> ''
), texts AS (
    SELECT line_id, file_name, line_no, line_text, fields, header,
        trim(fields[list_position(header, 'userID')], ' ') AS user_id,
        fields[list_position(header, 'assessmentItemID')] AS item_id,
        fields[list_position(header, 'testId')] AS test_id,
        trim(fields[list_position(header, 'answerCode')], ' ') AS correct,
        trim(fields[list_position(header, 'Timestamp')], ' ') AS ts,
        trim(fields[list_position(header, 'KnowledgeTag')], ' ') AS tag
    FROM split_lines LEFT JOIN headers USING (file_name)
), classed AS (
    SELECT *, CASE
        WHEN line_no = 1 THEN NULL
        WHEN coalesce(line_text, '') = '' THEN 'blank'
        WHEN header IS NULL OR NOT list_has_all(header,
            ['userID', 'assessmentItemID', 'testId', 'answerCode', 'Timestamp', 'KnowledgeTag'])
            THEN 'bad_header'
        WHEN fields IS NULL OR len(fields) <> len(header) THEN 'bad_count'
        WHEN user_id <> '' AND NOT (
                regexp_full_match(user_id, '-?[0-9]+') AND try_cast(user_id AS BIGINT) IS NOT NULL)
            OR correct <> '' AND NOT (
                regexp_full_match(correct, '-?[0-9]+') AND try_cast(correct AS INT) IS NOT NULL)
            OR tag <> '' AND NOT (
                regexp_full_match(tag, '-?[0-9]+') AND try_cast(tag AS INT) IS NOT NULL)
            THEN 'bad_number'
        WHEN ts <> '' AND (ts LIKE '0000%' OR length(ts) <> 19
            OR strftime(try_cast(ts AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM ts)
            THEN 'bad_time'
        ELSE 'accepted' END AS class
    FROM texts
)
SELECT file_name, count(class) AS n_lines,
    count(*) FILTER (class = 'blank') AS n_blank,
    count(*) FILTER (class = 'bad_header') AS n_bad_header,
    count(*) FILTER (class = 'bad_count') AS n_bad_count,
    count(*) FILTER (class = 'bad_number') AS n_bad_number,
    count(*) FILTER (class = 'bad_time') AS n_bad_time,
    count(*) FILTER (class = 'accepted') AS n_accepted
FROM classed
GROUP BY file_name
