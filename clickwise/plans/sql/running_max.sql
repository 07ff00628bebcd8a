-- Running largest event time per user; URL of the user's first click.
SELECT seq, user_name,
       first_value(url) OVER (PARTITION BY user_name ORDER BY seq ROWS UNBOUNDED PRECEDING) AS url,
       max(ts_ms) OVER (PARTITION BY user_name ORDER BY seq ROWS UNBOUNDED PRECEDING) AS ts_ms
FROM click_events
WHERE user_name IS NOT NULL
