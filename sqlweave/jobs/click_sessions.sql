WITH gaps AS (
  SELECT join_key_, click_ts, coalesce(click_ts - lag(click_ts) OVER (PARTITION BY join_key_ ORDER BY click_ts) > 1800000, true) AS opens
  FROM click_log WHERE join_key_ IS NOT NULL AND click_ts IS NOT NULL),
numbered AS (
  SELECT *, sum(CAST(opens AS INT)) OVER (PARTITION BY join_key_ ORDER BY click_ts, opens DESC ROWS UNBOUNDED PRECEDING) AS session FROM gaps)
SELECT join_key_, min(click_ts) AS start_ms, max(click_ts) AS end_ms, count(*) AS n FROM numbered GROUP BY join_key_, session
