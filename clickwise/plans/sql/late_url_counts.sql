-- A first count per URL and window, then a corrected count per late click.
WITH m AS (
    SELECT seq, url, CAST(floor(ts_ms / 10000.0) AS BIGINT) * 10000 AS window_start_ms,
           max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2001 AS wm_before
    FROM click_events
    WHERE ts_ms IS NOT NULL
), labelled AS (
    SELECT *, CASE WHEN wm_before IS NULL THEN 'on_time'
                   WHEN window_start_ms + 10000 - 1 + 60000 <= wm_before THEN 'too_late'
                   WHEN window_start_ms + 10000 - 1 <= wm_before THEN 'late'
                   ELSE 'on_time' END AS status
    FROM m
    WHERE url IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY url, window_start_ms ORDER BY seq ROWS UNBOUNDED PRECEDING) AS running
    FROM labelled
    WHERE status <> 'too_late'
)
SELECT url, window_start_ms, window_start_ms + 10000 AS window_end_ms, CAST(count(*) AS BIGINT) AS cnt, 'fire' AS kind
FROM counted WHERE status = 'on_time' GROUP BY url, window_start_ms
UNION ALL
SELECT url, window_start_ms, window_start_ms + 10000, CAST(running AS BIGINT), 'update'
FROM counted WHERE status = 'late'
