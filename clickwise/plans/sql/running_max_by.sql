-- Per click, the user's click with the largest event time so far; earlier wins a tie.
WITH r AS (
    SELECT seq, user_name, url, ts_ms FROM click_events
    WHERE user_name IS NOT NULL AND ts_ms IS NOT NULL
), best AS (
    SELECT seq,
           arg_max({'seq': seq, 'url': url, 'ts_ms': ts_ms}, {'t': ts_ms, 'n': -seq})
               OVER (PARTITION BY user_name ORDER BY seq ROWS UNBOUNDED PRECEDING) AS b,
           user_name
    FROM r
)
SELECT seq, b.seq AS max_seq, user_name, b.url AS url, b.ts_ms AS ts_ms FROM best
