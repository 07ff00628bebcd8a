-- Clicks per user in tumbling 10 s windows; late clicks of closed windows are dropped.
WITH marked AS (
    SELECT seq, user_name, ts_ms,
           max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM click_events
    WHERE ts_ms IS NOT NULL
), windows AS (
    SELECT user_name, CAST(floor(ts_ms / 10000.0) AS BIGINT) * 10000 AS window_start_ms, prior_max
    FROM marked
    WHERE user_name IS NOT NULL
)
SELECT user_name, CAST(count(*) AS BIGINT) AS cnt, window_start_ms, window_start_ms + 10000 AS window_end_ms
FROM windows
WHERE prior_max IS NULL OR window_start_ms + 10000 > prior_max
GROUP BY user_name, window_start_ms
