-- The URLs of each user session in event-time order (then seq).
WITH r AS (
    SELECT user_name, url, ts_ms, seq,
           lag(ts_ms) OVER (PARTITION BY user_name ORDER BY ts_ms, seq) AS prev_ts
    FROM click_events
    WHERE user_name IS NOT NULL AND ts_ms IS NOT NULL
), s AS (
    SELECT *, sum(CASE WHEN prev_ts IS NULL OR ts_ms - prev_ts > 2000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY user_name ORDER BY ts_ms, seq ROWS UNBOUNDED PRECEDING) AS sid
    FROM r
)
SELECT user_name, min(ts_ms) AS session_start_ms, list(url ORDER BY ts_ms, seq) AS urls
FROM s GROUP BY user_name, sid
