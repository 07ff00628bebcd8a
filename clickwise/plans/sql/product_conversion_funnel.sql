WITH clicks AS (
    SELECT DISTINCT user_name, url, ts_ms FROM click_events
    WHERE user_name IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL
), users AS (
    SELECT v.url, v.user_name, bool_or(c.ts_ms IS NOT NULL) AS to_cart, bool_or(k.ts_ms IS NOT NULL) AS to_checkout
    FROM clicks v
    LEFT JOIN clicks c ON c.user_name = v.user_name AND c.url = './cart'
        AND c.ts_ms > v.ts_ms AND c.ts_ms <= v.ts_ms + 3600000
    LEFT JOIN clicks k ON k.user_name = c.user_name AND k.url = './checkout'
        AND k.ts_ms > c.ts_ms AND k.ts_ms <= v.ts_ms + 3600000
    WHERE starts_with(v.url, './prod?id=')
    GROUP BY ALL
)
SELECT url, count(*) AS viewers, count(*) FILTER (to_cart) AS cart_users, count(*) FILTER (to_checkout) AS checkout_users
FROM users GROUP BY url
