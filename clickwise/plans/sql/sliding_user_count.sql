-- Clicks per user in 1 h windows every 5 min; late clicks of closed windows are dropped.
WITH marked AS (
    SELECT seq, user_name, ts_ms,
           max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM click_events
    WHERE ts_ms IS NOT NULL
), windows AS (
    SELECT m.user_name, CAST(floor(m.ts_ms / 300000.0) AS BIGINT) * 300000 - k.i * 300000 AS window_start_ms, m.prior_max
    FROM marked m CROSS JOIN range(12) AS k(i)
    WHERE m.user_name IS NOT NULL
)
SELECT user_name, CAST(count(*) AS BIGINT) AS cnt, window_start_ms, window_start_ms + 3600000 AS window_end_ms
FROM windows
WHERE prior_max IS NULL OR window_start_ms + 3600000 > prior_max
GROUP BY user_name, window_start_ms
