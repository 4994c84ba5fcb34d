WITH per_key AS (SELECT dt, join_key_, count(*) AS n FROM click_log GROUP BY dt, join_key_),
days AS (SELECT dt, CAST(sum(n) AS BIGINT) AS day_rows FROM per_key GROUP BY dt),
best AS (SELECT dt, join_key_, n FROM per_key WHERE join_key_ IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY dt ORDER BY n DESC, join_key_) = 1)
SELECT d.dt, b.join_key_, b.n, d.day_rows, b.n / d.day_rows AS share
FROM days d LEFT JOIN best b ON b.dt = d.dt
