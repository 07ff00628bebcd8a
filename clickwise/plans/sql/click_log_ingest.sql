-- Accepted clicks from raw log lines: comma split with trailing empty fields dropped,
-- at least three fields, ends trimmed of U+0000..U+0020, time an optional sign and
-- digits after one trailing 'L', within signed 64-bit range.
WITH f AS (
    SELECT file_name, line_no, string_split(regexp_replace(value, ',+$', ''), ',') AS fields
    FROM click_log_lines
), p AS (
    SELECT file_name, line_no, len(fields) AS n,
           regexp_replace(fields[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS user_name,
           regexp_replace(fields[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS url,
           regexp_replace(regexp_replace(fields[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'L$', '') AS t
    FROM f
)
SELECT file_name, line_no, user_name, url, TRY_CAST(t AS BIGINT) AS ts_ms
FROM p
WHERE n >= 3 AND regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL
