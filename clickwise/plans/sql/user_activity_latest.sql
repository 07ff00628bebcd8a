-- Per user: clicks, first and last event time, URL and seq of the last arrived click.
SELECT user_name, CAST(count(*) AS BIGINT) AS clicks, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms,
       arg_max({'u': url}, seq).u AS last_url, max(seq) AS last_seq
FROM click_events
WHERE user_name IS NOT NULL
GROUP BY user_name
