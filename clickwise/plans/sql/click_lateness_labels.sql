-- Lateness status per click: 10 s tumbling windows, 2 s delay, 60 s lateness.
WITH m AS (
    SELECT seq, CAST(floor(ts_ms / 10000.0) AS BIGINT) * 10000 AS window_start_ms,
           max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2001 AS wm_before
    FROM click_events
    WHERE ts_ms IS NOT NULL
)
SELECT seq, window_start_ms, wm_before,
       CASE WHEN wm_before IS NULL THEN 'on_time'
            WHEN window_start_ms + 10000 - 1 + 60000 <= wm_before THEN 'too_late'
            WHEN window_start_ms + 10000 - 1 <= wm_before THEN 'late'
            ELSE 'on_time' END AS status
FROM m
