-- Views per distinct user in 10 s windows every 2 s.
WITH marked AS (
    SELECT seq, user_name, ts_ms,
           max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM click_events
    WHERE ts_ms IS NOT NULL
), windows AS (
    SELECT m.user_name, CAST(floor(m.ts_ms / 2000.0) AS BIGINT) * 2000 - k.i * 2000 AS window_start_ms, m.prior_max
    FROM marked m CROSS JOIN range(5) AS k(i)
    WHERE m.user_name IS NOT NULL
)
SELECT window_start_ms, window_start_ms + 10000 AS window_end_ms,
       CAST(count(*) AS BIGINT) AS pv, CAST(count(DISTINCT user_name) AS BIGINT) AS uv,
       count(*) / count(DISTINCT user_name) AS pv_per_uv
FROM windows
WHERE prior_max IS NULL OR window_start_ms + 10000 > prior_max
GROUP BY window_start_ms
