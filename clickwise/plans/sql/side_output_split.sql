-- Main output: the user; side output: 'side-output: ' and the URL.
SELECT seq, 'main' AS output, user_name AS value FROM click_events
UNION ALL SELECT seq, 'side', 'side-output: ' || coalesce(url, 'null') FROM click_events
