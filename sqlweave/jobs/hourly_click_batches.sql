WITH RECURSIVE
s AS (SELECT epoch_ms(TIMESTAMP '2024-03-07 00:00:00') AS d0),
h AS (SELECT CAST(range AS INTEGER) AS hour, d0 + range * 3600000 AS start_ms FROM range(24), s),
k AS (SELECT click_ts FROM click_log WHERE dt = '2024-03-07' AND event_id IN ('SearchList_ItemClick', 'Searchlist_ItemClick', 'SearchList_AddToCart')
  AND page_param NOT IN ('search:0000_0000_none_0')
  AND strpos(page_param, ':') > 0
  AND split_part(page_param, ':', 1) = 'search'
  AND len(string_split(page_param, '_')) >= 4
  AND len(string_split(event_param, '_')) >= 5
  AND split_part(event_param, '_', 1) <> ''),
counts AS (SELECT h.hour, h.start_ms, h.start_ms + 3600000 AS end_ms, count(k.click_ts) AS n
           FROM h LEFT JOIN k ON k.click_ts >= h.start_ms AND k.click_ts < h.start_ms + 3600000
           GROUP BY h.hour, h.start_ms),
fold AS (
  SELECT hour, start_ms, end_ms, n, 0 AS batch, CAST(n AS BIGINT) AS total FROM counts WHERE hour = 0
  UNION ALL
  SELECT c.hour, c.start_ms, c.end_ms, c.n,
         CASE WHEN f.total > 15000000 THEN f.batch + 1 ELSE f.batch END,
         CASE WHEN f.total > 15000000 THEN 0 ELSE f.total END + c.n
  FROM fold f JOIN counts c ON c.hour = f.hour + 1)
SELECT hour, start_ms, end_ms, n, CAST(batch AS INTEGER) AS batch FROM fold
