WITH entries AS (
  SELECT join_key_, seq, unnest(map_keys(scores)) AS k, unnest(map_values(scores)) AS v FROM score_maps),
updates AS (
  SELECT join_key_, seq, k, v FROM entries
  QUALIFY row_number() OVER (PARTITION BY join_key_, k, seq ORDER BY (v IS NOT NULL) DESC, v DESC) = 1),
clicks AS (SELECT row_number() OVER () AS r, log_id, dt, join_key_, click_ts FROM click_log),
held AS (
  SELECT c.r, u.k, u.v
  FROM (SELECT c.r, c.join_key_, c.click_ts, n.k
        FROM clicks c JOIN (SELECT DISTINCT join_key_, k FROM updates) n ON n.join_key_ = c.join_key_) c
  ASOF JOIN updates u ON u.join_key_ = c.join_key_ AND u.k = c.k AND c.click_ts >= u.seq)
SELECT any_value(c.log_id), any_value(c.dt), any_value(c.join_key_), any_value(c.click_ts),
       coalesce(map_from_entries(list({'k': h.k, 'v': h.v}) FILTER (WHERE h.k IS NOT NULL)),
                CAST(MAP {} AS MAP(VARCHAR, DOUBLE))) AS scores
FROM clicks c LEFT JOIN held h ON h.r = c.r
GROUP BY c.r
