-- Per user, the click with the largest event time, ties to the largest seq.
SELECT user_name, arg_max({'url': url}, {'t': ts_ms, 's': seq}).url AS url,
       max(ts_ms) AS ts_ms, arg_max(seq, {'t': ts_ms, 's': seq}) AS seq
FROM click_events
WHERE user_name IS NOT NULL AND ts_ms IS NOT NULL
GROUP BY user_name
