-- Each click's event time beside the watermark it met (delay 0).
WITH m AS (
    SELECT seq, ts_ms,
           max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm_before
    FROM click_events
    WHERE ts_ms IS NOT NULL
)
SELECT seq, ts_ms, wm_before,
       CASE WHEN wm_before IS NOT NULL THEN greatest(wm_before + 1 - ts_ms, 0) END AS behind_ms
FROM m
