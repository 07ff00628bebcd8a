-- Per log file, lines accepted and rejected by the click-line rules.
WITH f AS (
    SELECT file_name, string_split(regexp_replace(value, ',+$', ''), ',') AS fields
    FROM click_log_lines
), p AS (
    SELECT file_name, len(fields) AS n,
           regexp_replace(regexp_replace(fields[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'L$', '') AS t
    FROM f
), j AS (
    SELECT file_name, (n >= 3 AND regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL) AS ok
    FROM p
)
SELECT file_name, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS accepted,
       CAST(count(*) FILTER (WHERE NOT ok OR ok IS NULL) AS BIGINT) AS rejected
FROM j GROUP BY file_name
