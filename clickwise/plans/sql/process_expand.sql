-- Extra rows for 'mika_r' and 'juno_p', then every click rendered as Event{...}.
WITH rendered AS (
    SELECT seq, user_name, url,
           'Event{user=''' || coalesce(user_name, 'null') || ''', url=''' || coalesce(url, 'null')
           || ''', timestamp='
           || coalesce(strftime(epoch_ms(ts_ms), '%Y-%m-%d %H:%M:%S') || '.'
                       || regexp_replace(lpad(CAST(((ts_ms % 1000) + 1000) % 1000 AS VARCHAR), 3, '0'), '0{1,2}$', ''),
                       'null')
           || '}' AS line
    FROM click_events
)
SELECT seq, CAST(0 AS INTEGER) AS pos, user_name || ' clicks ' || coalesce(url, 'null') AS value
FROM rendered WHERE user_name = 'mika_r'
UNION ALL SELECT seq, CAST(0 AS INTEGER), user_name FROM rendered WHERE user_name = 'juno_p'
UNION ALL SELECT seq, CAST(1 AS INTEGER), user_name FROM rendered WHERE user_name = 'juno_p'
UNION ALL
SELECT seq,
       CAST(CASE WHEN user_name = 'mika_r' THEN 1 WHEN user_name = 'juno_p' THEN 2 ELSE 0 END AS INTEGER),
       line
FROM rendered
