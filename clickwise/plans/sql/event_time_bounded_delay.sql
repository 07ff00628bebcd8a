-- Event time and the watermark after each click, delay 2 s.
SELECT seq, make_timestamp(ts_ms * 1000) AS event_time,
       max(ts_ms) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) - 2001 AS watermark_ms
FROM click_events
