-- One row per single-space token of every line; trailing empty tokens dropped,
-- a line of only spaces gives none.
WITH t AS (
    SELECT file_name, line_no,
           CASE WHEN regexp_matches(value, '^ +$') THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END AS toks
    FROM text_lines
)
SELECT file_name, line_no, CAST(i - 1 AS INTEGER) AS pos, toks[i] AS token
FROM t, range(1, len(toks) + 1) AS r(i)
