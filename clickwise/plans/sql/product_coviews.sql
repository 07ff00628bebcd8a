-- The five products that share most of their viewers with each product.
WITH v AS (
    SELECT DISTINCT user_name, url FROM click_events WHERE user_name IS NOT NULL AND starts_with(url, './prod?id=')
), n AS (
    SELECT url, count(*) AS viewers FROM v GROUP BY url
), p AS (
    SELECT a.url, b.url AS other_url, count(*) AS common_viewers
    FROM v a JOIN v b ON a.user_name = b.user_name AND a.url <> b.url GROUP BY a.url, b.url
), s AS (
    SELECT p.*, common_viewers / CAST(a.viewers + b.viewers - common_viewers AS DOUBLE) AS similarity
    FROM p JOIN n a ON a.url = p.url JOIN n b ON b.url = p.other_url
), r AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY url ORDER BY similarity DESC, common_viewers DESC, other_url) AS INTEGER) AS rank FROM s
)
SELECT url, rank, other_url, common_viewers, similarity FROM r WHERE rank <= 5
