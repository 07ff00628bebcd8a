-- The '+'-separated terms of search URLs.
WITH s AS (
    SELECT seq, string_split(substr(url, length('./search?q=') + 1), '+') AS terms
    FROM click_events WHERE starts_with(url, './search?q=')
)
SELECT seq, CAST(i - 1 AS INTEGER) AS pos, terms[i] AS term FROM s, range(1, len(terms) + 1) AS r(i)
