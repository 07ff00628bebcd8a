-- Occurrences of every token per file.
WITH t AS (
    SELECT file_name, CASE WHEN regexp_matches(value, '^ +$') THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END AS toks
    FROM text_lines
)
SELECT file_name, word, CAST(count(*) AS BIGINT) AS cnt
FROM (SELECT file_name, unnest(toks) AS word FROM t) GROUP BY file_name, word
