-- The two most viewed URLs per sliding 10 s window every 5 s, ties by URL.
WITH marked AS (
    SELECT seq, url, ts_ms,
           max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM click_events
    WHERE ts_ms IS NOT NULL
), windows AS (
    SELECT m.url, CAST(floor(m.ts_ms / 5000.0) AS BIGINT) * 5000 - k.i * 5000 AS window_start_ms, m.prior_max
    FROM marked m CROSS JOIN (VALUES (0), (1)) AS k(i)
    WHERE m.url IS NOT NULL
), counts AS (
    SELECT url, window_start_ms, CAST(count(*) AS BIGINT) AS cnt
    FROM windows
    WHERE prior_max IS NULL OR window_start_ms + 10000 > prior_max
    GROUP BY url, window_start_ms
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY window_start_ms ORDER BY cnt DESC, url COLLATE "binary") AS rnk
    FROM counts
)
SELECT window_start_ms, window_start_ms + 10000 AS window_end_ms, CAST(rnk AS INTEGER) AS rank, url, cnt
FROM ranked
WHERE rnk <= 2
