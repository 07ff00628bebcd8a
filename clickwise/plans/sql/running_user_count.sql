-- Each click with its user's click count so far, in seq order.
SELECT seq, user_name,
       CAST(count(*) OVER (PARTITION BY user_name ORDER BY seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cnt
FROM click_events
WHERE user_name IS NOT NULL
