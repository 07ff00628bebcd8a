-- The part of each URL before the first '?', or all of it.
SELECT seq, CASE WHEN url IS NULL THEN NULL WHEN strpos(url, '?') > 0 THEN substr(url, 1, strpos(url, '?') - 1) ELSE url END AS value
FROM click_events
