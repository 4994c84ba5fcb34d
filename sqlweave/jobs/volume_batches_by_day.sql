WITH RECURSIVE
days AS (SELECT DISTINCT dt, epoch_ms(CAST(CAST(dt AS DATE) AS TIMESTAMP)) AS d0 FROM click_log),
h AS (SELECT dt, CAST(range AS INTEGER) AS hour, d0 + range * 3600000 AS start_ms FROM days, range(24)),
k AS (SELECT dt, click_ts FROM click_log WHERE event_id IN ('SearchList_ItemClick', 'Searchlist_ItemClick', 'SearchList_AddToCart')
  AND page_param NOT IN ('search:0000_0000_none_0')
  AND strpos(page_param, ':') > 0
  AND split_part(page_param, ':', 1) = 'search'
  AND len(string_split(page_param, '_')) >= 4
  AND len(string_split(event_param, '_')) >= 5
  AND split_part(event_param, '_', 1) <> ''),
counts AS (SELECT h.dt, h.hour, count(k.click_ts) AS n
           FROM h LEFT JOIN k ON k.dt = h.dt AND k.click_ts >= h.start_ms AND k.click_ts < h.start_ms + 3600000
           GROUP BY h.dt, h.hour),
fold AS (
  SELECT dt, hour, n, 0 AS batch, CAST(n AS BIGINT) AS total FROM counts WHERE hour = 0
  UNION ALL
  SELECT c.dt, c.hour, c.n,
         CASE WHEN f.total > 100 THEN f.batch + 1 ELSE f.batch END,
         CASE WHEN f.total > 100 THEN 0 ELSE f.total END + c.n
  FROM fold f JOIN counts c ON c.dt = f.dt AND c.hour = f.hour + 1)
SELECT dt, hour, n, CAST(batch AS INTEGER) AS batch FROM fold
