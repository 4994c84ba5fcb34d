WITH days AS (
  SELECT strftime(DATE '2024-03-01' + CAST(range AS INTEGER), '%Y-%m-%d') AS dt,
         epoch_ms(TIMESTAMP '2024-03-02 00:00:00') + range * 86400000 AS upto
  FROM range(14)),
rows_by_day AS (SELECT d.dt, s.join_key_, s.seq, s.scores FROM days d JOIN score_maps s ON s.seq < d.upto),
entries AS (
  SELECT dt, join_key_, seq, unnest(map_keys(scores)) AS k, unnest(map_values(scores)) AS v FROM rows_by_day),
latest AS (
  SELECT dt, join_key_, k, v FROM entries
  QUALIFY row_number() OVER (PARTITION BY dt, join_key_, k ORDER BY seq DESC, (v IS NOT NULL) DESC, v DESC) = 1),
keys AS (SELECT DISTINCT dt, join_key_ FROM rows_by_day)
SELECT keys.dt, keys.join_key_,
       coalesce(map_from_entries(list({'k': p.k, 'v': p.v}) FILTER (WHERE p.k IS NOT NULL)),
                CAST(MAP {} AS MAP(VARCHAR, DOUBLE))) AS scores
FROM keys LEFT JOIN latest p ON p.dt = keys.dt AND p.join_key_ = keys.join_key_
GROUP BY keys.dt, keys.join_key_
