-- seq, user and URL as stored, and the constant 1, per click.
SELECT seq, user_name, url, CAST(1 AS INTEGER) AS one FROM click_events
