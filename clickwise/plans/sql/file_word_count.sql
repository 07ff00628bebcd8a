-- Occurrences of every single-space token over all lines.
WITH t AS (
    SELECT CASE WHEN regexp_matches(value, '^ +$') THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END AS toks
    FROM text_lines
)
SELECT word, CAST(count(*) AS BIGINT) AS cnt FROM (SELECT unnest(toks) AS word FROM t) GROUP BY word
