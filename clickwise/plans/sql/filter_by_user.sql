-- Every click of the user 'mika_r', exact match.
SELECT * FROM click_events WHERE user_name = 'mika_r'
