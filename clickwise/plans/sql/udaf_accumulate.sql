-- Per user: clicks, distinct non-null URLs and their ratio.
SELECT user_name, CAST(count(*) AS BIGINT) AS clicks, CAST(count(DISTINCT url) AS BIGINT) AS distinct_urls,
       CASE WHEN count(DISTINCT url) > 0 THEN count(*) / count(DISTINCT url) END AS ratio
FROM click_events WHERE user_name IS NOT NULL GROUP BY user_name
