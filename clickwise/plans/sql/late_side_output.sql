-- Clicks that arrive after their window's allowed lateness, unchanged.
WITH m AS (
    SELECT *, CAST(floor(ts_ms / 10000.0) AS BIGINT) * 10000 + 10000 AS window_end_ms,
           max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2001 AS wm_before
    FROM click_events
    WHERE ts_ms IS NOT NULL
)
SELECT seq, event_id, user_name, url, ts_ms, arrived_at
FROM m
WHERE window_end_ms - 1 + 60000 <= wm_before
