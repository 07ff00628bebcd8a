-- The three most viewed URLs per UTC hour of event time, from accepted log lines.
WITH f AS (
    SELECT string_split(regexp_replace(value, ',+$', ''), ',') AS fields FROM click_log_lines
), p AS (
    SELECT len(fields) AS n,
           regexp_replace(fields[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS url,
           regexp_replace(regexp_replace(fields[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'L$', '') AS t
    FROM f
), c AS (
    SELECT CAST(floor(TRY_CAST(t AS BIGINT) / 3600000.0) AS BIGINT) * 3600000 AS hour_start_ms, url,
           CAST(count(*) AS BIGINT) AS cnt
    FROM p
    WHERE n >= 3 AND regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL
    GROUP BY 1, 2
), r AS (
    SELECT *, row_number() OVER (PARTITION BY hour_start_ms ORDER BY cnt DESC, url COLLATE "binary") AS rnk FROM c
)
SELECT hour_start_ms, CAST(rnk AS INTEGER) AS rank, url, cnt FROM r WHERE rnk <= 3
