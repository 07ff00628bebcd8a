-- Arrival rows per click and one timer per distinct (user, ts + 10 s).
SELECT 'arrival' AS kind, seq, user_name, ts_ms AS time_ms
FROM click_events WHERE user_name IS NOT NULL AND ts_ms IS NOT NULL
UNION ALL
SELECT 'timer', min(seq), user_name, ts_ms + 10000
FROM click_events WHERE user_name IS NOT NULL AND ts_ms IS NOT NULL
GROUP BY user_name, ts_ms + 10000
