-- Task i of two emits the numbers whose truncated remainder modulo 2 is i.
SELECT CAST(value % 2 AS INTEGER) AS task, seq, value FROM number_feed WHERE value % 2 IN (0, 1)
