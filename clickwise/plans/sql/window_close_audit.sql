-- Counted clicks per user per 10 s window under a 5 s delay, and the watermark that
-- closed the window: the first M - 5001 reaching window_end - 1.
WITH m AS (
    SELECT seq, user_name, ts_ms,
           max(ts_ms) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS mark,
           max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
    FROM click_events
    WHERE ts_ms IS NOT NULL
), counts AS (
    SELECT user_name, CAST(floor(ts_ms / 10000.0) AS BIGINT) * 10000 AS window_start_ms, CAST(count(*) AS BIGINT) AS cnt
    FROM m
    WHERE user_name IS NOT NULL
      AND (prior IS NULL OR CAST(floor(ts_ms / 10000.0) AS BIGINT) * 10000 + 10000 > prior - 5000)
    GROUP BY 1, 2
), ends AS (
    SELECT DISTINCT window_start_ms + 10000 AS window_end_ms FROM counts
), closes AS (
    SELECT e.window_end_ms, min(m.mark) - 5001 AS close_wm_ms
    FROM ends e LEFT JOIN m ON m.mark - 5001 >= e.window_end_ms - 1
    GROUP BY e.window_end_ms
)
SELECT c.user_name, c.window_start_ms, c.window_start_ms + 10000 AS window_end_ms, c.cnt, cl.close_wm_ms
FROM counts c JOIN closes cl ON cl.window_end_ms = c.window_start_ms + 10000
