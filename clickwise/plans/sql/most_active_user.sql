-- After each click, the user with the most clicks so far; the newer one wins a tie.
WITH c AS (
    SELECT seq, user_name, count(*) OVER (PARTITION BY user_name ORDER BY seq ROWS UNBOUNDED PRECEDING) AS cnt
    FROM click_events
    WHERE user_name IS NOT NULL
)
SELECT seq,
       arg_max(user_name, cnt * 1000000000000 + seq) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS leader,
       CAST(max(cnt) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS leader_cnt
FROM c
