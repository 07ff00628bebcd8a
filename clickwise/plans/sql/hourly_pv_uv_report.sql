-- Page views, distinct users and views per user per hour of event time.
SELECT CAST(floor(ts_ms / 3600000.0) AS BIGINT) * 3600000 AS hour_start_ms,
       CAST(count(*) AS BIGINT) AS pv,
       CAST(count(DISTINCT user_name) AS BIGINT) AS uv,
       CASE WHEN count(DISTINCT user_name) > 0 THEN count(*) / count(DISTINCT user_name) END AS pv_per_uv
FROM click_events
WHERE ts_ms IS NOT NULL
GROUP BY 1
