-- The URL for 'mika_r', all three fields for 'juno_p', nothing for anyone else.
SELECT seq, CAST(0 AS INTEGER) AS pos, url AS value FROM click_events WHERE user_name = 'mika_r'
UNION ALL SELECT seq, CAST(0 AS INTEGER), user_name FROM click_events WHERE user_name = 'juno_p'
UNION ALL SELECT seq, CAST(1 AS INTEGER), url FROM click_events WHERE user_name = 'juno_p'
UNION ALL SELECT seq, CAST(2 AS INTEGER), CAST(ts_ms AS VARCHAR) FROM click_events WHERE user_name = 'juno_p'
