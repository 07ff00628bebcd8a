-- Distinct users per URL and 10 s tumbling window, sorted by code point.
SELECT url, CAST(floor(ts_ms / 10000.0) AS BIGINT) * 10000 AS window_start_ms,
       CAST(floor(ts_ms / 10000.0) AS BIGINT) * 10000 + 10000 AS window_end_ms,
       list_sort(list(DISTINCT user_name), 'ASC') AS users
FROM click_events
WHERE ts_ms IS NOT NULL AND url IS NOT NULL AND user_name IS NOT NULL
GROUP BY 1, 2
