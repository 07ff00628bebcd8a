-- Steps from page to page, at most 2 s apart, over each event's first delivery.
WITH v AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY seq) AS delivery FROM click_events)
    WHERE delivery = 1 AND user_name IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL
), s AS (
    SELECT url AS from_url, lead(url) OVER w AS to_url, lead(ts_ms) OVER w - ts_ms AS pause
    FROM v WINDOW w AS (PARTITION BY user_name ORDER BY ts_ms, seq)
), p AS (
    SELECT from_url, to_url, count(*) AS cnt FROM s WHERE pause <= 2000 GROUP BY from_url, to_url
)
SELECT from_url, to_url, cnt, CAST(cnt AS DOUBLE) / sum(cnt) OVER (PARTITION BY from_url) AS share FROM p
