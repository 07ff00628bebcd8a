-- The three most active users per tumbling 10 s window, ties by user name.
WITH marked AS (
    SELECT seq, user_name, ts_ms,
           max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM click_events
    WHERE ts_ms IS NOT NULL
), counts AS (
    SELECT user_name, CAST(floor(ts_ms / 10000.0) AS BIGINT) * 10000 AS window_start_ms, CAST(count(*) AS BIGINT) AS cnt
    FROM marked
    WHERE user_name IS NOT NULL
      AND (prior_max IS NULL OR CAST(floor(ts_ms / 10000.0) AS BIGINT) * 10000 + 10000 > prior_max)
    GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY window_start_ms ORDER BY cnt DESC, user_name COLLATE "binary") AS rnk
    FROM counts
)
SELECT window_start_ms, window_start_ms + 10000 AS window_end_ms, CAST(rnk AS INTEGER) AS rank, user_name, cnt
FROM ranked
WHERE rnk <= 3
