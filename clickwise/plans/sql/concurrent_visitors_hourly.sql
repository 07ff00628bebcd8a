-- Most visitors present at one millisecond of each hour. The number only rises where somebody clicks or an hour begins.
WITH c AS (
    SELECT DISTINCT user_name, CAST(ts_ms AS HUGEINT) AS ts FROM click_events WHERE user_name IS NOT NULL AND ts_ms IS NOT NULL
), t AS (
    SELECT ts AS moment FROM c
    UNION
    SELECT ts + 1999 - ((ts + 1999) % 3600000 + 3600000) % 3600000 FROM c WHERE ((ts + 1999) % 3600000 + 3600000) % 3600000 < 1999
), n AS (
    SELECT moment, moment - (moment % 3600000 + 3600000) % 3600000 AS hour, count(DISTINCT user_name) AS visitors
    FROM t JOIN c ON c.ts <= moment AND c.ts > moment - 2000 GROUP BY moment
), r AS (
    SELECT *, row_number() OVER (PARTITION BY hour ORDER BY visitors DESC, moment) AS place FROM n WHERE hour >= -9223372036854775808
)
SELECT CAST(hour AS BIGINT) AS hour_start_ms, visitors AS peak_visitors, CAST(moment AS BIGINT) AS peak_at_ms
FROM r WHERE place = 1 AND hour <= 9223372036854775807
