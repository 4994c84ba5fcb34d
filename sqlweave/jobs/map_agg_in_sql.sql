WITH entries AS (
  SELECT join_key_, unnest(map_keys(scores)) AS k, unnest(map_values(scores)) AS v FROM score_maps),
per_name AS (SELECT join_key_, k, max(v) AS v FROM entries GROUP BY join_key_, k),
keys AS (SELECT join_key_, count(*) AS n FROM score_maps GROUP BY join_key_)
SELECT keys.join_key_, keys.n,
       coalesce(map_from_entries(list({'k': p.k, 'v': p.v}) FILTER (WHERE p.k IS NOT NULL)),
                CAST(MAP {} AS MAP(VARCHAR, DOUBLE))) AS scores
FROM keys LEFT JOIN per_name p ON p.join_key_ = keys.join_key_
GROUP BY keys.join_key_, keys.n
