WITH b AS (SELECT CAST(range AS INTEGER) AS bucket,
                  epoch_ms(TIMESTAMP '2024-03-01 00:00:00') + range * 3600000 AS start_ms FROM range(336))
SELECT b.bucket, b.start_ms, count(c.log_id) AS n
FROM b LEFT JOIN click_log c ON c.click_ts >= b.start_ms AND c.click_ts < b.start_ms + 3600000
GROUP BY b.bucket, b.start_ms
