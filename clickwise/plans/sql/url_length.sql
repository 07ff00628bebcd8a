-- URL length in Unicode code points.
SELECT seq, CAST(length(url) AS INTEGER) AS url_len FROM click_events
