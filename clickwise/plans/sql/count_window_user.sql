-- One row per full group of five consecutive clicks of a user.
WITH c AS (
    SELECT seq, user_name, row_number() OVER (PARTITION BY user_name ORDER BY seq) AS rn
    FROM click_events
    WHERE user_name IS NOT NULL
)
SELECT user_name, CAST((rn - 1) // 5 AS BIGINT) AS group_no, min(seq) AS first_seq, max(seq) AS last_seq,
       CAST(count(*) AS BIGINT) AS cnt
FROM c
GROUP BY user_name, (rn - 1) // 5
HAVING count(*) = 5
