-- Exact distinct users per 10 s window every 5 s, among clicks counted in the window.
WITH marked AS (
    SELECT seq, user_name, ts_ms,
           max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM click_events
    WHERE ts_ms IS NOT NULL
), windows AS (
    SELECT m.user_name, CAST(floor(m.ts_ms / 5000.0) AS BIGINT) * 5000 - k.i * 5000 AS window_start_ms, m.prior_max
    FROM marked m CROSS JOIN (VALUES (0), (1)) AS k(i)
)
SELECT window_start_ms, window_start_ms + 10000 AS window_end_ms, CAST(count(DISTINCT user_name) AS BIGINT) AS uv
FROM windows
WHERE (prior_max IS NULL OR window_start_ms + 10000 > prior_max)
GROUP BY window_start_ms
HAVING count(DISTINCT user_name) > 0
