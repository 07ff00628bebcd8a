-- Event time and the watermark after each click, delay 0.
SELECT seq, make_timestamp(ts_ms * 1000) AS event_time,
       max(ts_ms) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) - 1 AS watermark_ms
FROM click_events
