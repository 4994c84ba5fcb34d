WITH RECURSIVE times AS (
  SELECT click_ts, count(*) AS n, sum(count(*)) OVER (ORDER BY click_ts) - count(*) AS place
  FROM click_log WHERE click_ts IS NOT NULL GROUP BY click_ts),
starts AS (
  SELECT 0 AS batch, min(place) AS place FROM times
  UNION ALL
  SELECT s.batch + 1, min(t.place) FROM starts s JOIN times t ON t.place > s.place + 100 GROUP BY s.batch)
SELECT s.batch, min(t.click_ts) AS first_ms, max(t.click_ts) AS last_ms, CAST(sum(t.n) AS BIGINT) AS n
FROM times t ASOF JOIN starts s ON t.place >= s.place GROUP BY s.batch
