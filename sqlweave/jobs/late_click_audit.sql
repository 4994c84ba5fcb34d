SELECT dt, count(*) AS n_rows,
       count(*) FILTER (WHERE click_ts < s) AS n_late,
       count(*) FILTER (WHERE click_ts >= s + 86400000) AS n_ahead,
       count(*) FILTER (WHERE click_ts IS NULL) AS n_null_ts
FROM (SELECT *, epoch_ms(CAST(CAST(dt AS DATE) AS TIMESTAMP)) AS s FROM click_log) GROUP BY dt
