-- Each token with its occurrences so far in reading order.
WITH t AS (
    SELECT file_name, line_no,
           CASE WHEN regexp_matches(value, '^ +$') THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END AS toks
    FROM text_lines
), k AS (
    SELECT file_name, line_no, CAST(i - 1 AS INTEGER) AS pos, toks[i] AS word
    FROM t, range(1, len(toks) + 1) AS r(i)
)
SELECT file_name, line_no, pos, word,
       CAST(count(*) OVER (PARTITION BY word ORDER BY file_name COLLATE "binary", line_no, pos ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cnt
FROM k
