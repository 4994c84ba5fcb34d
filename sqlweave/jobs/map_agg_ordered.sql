WITH entries AS (
  SELECT join_key_, seq, unnest(map_keys(scores)) AS k, unnest(map_values(scores)) AS v FROM score_maps),
latest AS (
  SELECT join_key_, k, v FROM entries
  QUALIFY row_number() OVER (PARTITION BY join_key_, k ORDER BY seq DESC, (v IS NOT NULL) DESC, v DESC) = 1),
keys AS (SELECT DISTINCT join_key_ FROM score_maps)
SELECT keys.join_key_,
       coalesce(map_from_entries(list({'k': p.k, 'v': p.v}) FILTER (WHERE p.k IS NOT NULL)),
                CAST(MAP {} AS MAP(VARCHAR, DOUBLE))) AS scores
FROM keys LEFT JOIN latest p ON p.join_key_ = keys.join_key_
GROUP BY keys.join_key_
