-- Views, session starts, session ends and one-click sessions per page (2 s gap).
WITH v AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY seq) AS delivery FROM click_events)
    WHERE delivery = 1 AND user_name IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL
), s AS (
    SELECT url, coalesce(ts_ms - lag(ts_ms) OVER w > 2000, true) AS starts,
           coalesce(lead(ts_ms) OVER w - ts_ms > 2000, true) AS stops
    FROM v WINDOW w AS (PARTITION BY user_name ORDER BY ts_ms, seq)
), t AS (
    SELECT url, count(*) AS views, count(*) FILTER (starts) AS entries, count(*) FILTER (stops) AS exits,
           count(*) FILTER (starts AND stops) AS bounces
    FROM s GROUP BY url
)
SELECT *, CASE WHEN entries > 0 THEN CAST(bounces AS DOUBLE) / entries END AS bounce_rate FROM t
