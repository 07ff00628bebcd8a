-- Three rows per click: user, URL and timestamp in decimal.
SELECT seq, CAST(0 AS INTEGER) AS pos, user_name AS value FROM click_events
UNION ALL SELECT seq, CAST(1 AS INTEGER), url FROM click_events
UNION ALL SELECT seq, CAST(2 AS INTEGER), CAST(ts_ms AS VARCHAR) FROM click_events
