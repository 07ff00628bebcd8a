-- The first delivery (smallest seq) of each event.
SELECT seq, event_id, user_name, url, ts_ms, arrived_at
FROM click_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1
