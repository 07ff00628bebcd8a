-- The ten most frequent tokens, ties by word.
WITH t AS (
    SELECT CASE WHEN regexp_matches(value, '^ +$') THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END AS toks
    FROM text_lines
), c AS (
    SELECT word, CAST(count(*) AS BIGINT) AS cnt FROM (SELECT unnest(toks) AS word FROM t) GROUP BY word
)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word COLLATE "binary") AS INTEGER) AS rank, word, cnt
FROM c ORDER BY cnt DESC, word COLLATE "binary" LIMIT 10
