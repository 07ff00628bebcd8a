-- Shard of each number: value modulo 2 as a non-negative remainder; null to shard 0.
SELECT seq, value, CAST(coalesce(((value % 2) + 2) % 2, 0) AS INTEGER) AS shard FROM number_feed
