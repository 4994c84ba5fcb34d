WITH u AS (SELECT DISTINCT dt, join_key_ FROM click_log),
m AS (SELECT dt, EXISTS (SELECT 1 FROM flagged_keys f WHERE f.dt = u.dt AND f.join_key_ IS NOT DISTINCT FROM u.join_key_) AS hit FROM u)
SELECT dt, count(*) AS n_keys, count(*) FILTER (WHERE hit) AS n_matched, count(*) FILTER (WHERE NOT hit) AS n_unmatched,
       CASE WHEN count(*) FILTER (WHERE hit) < count(*) FILTER (WHERE NOT hit) THEN 'matched' ELSE 'unmatched' END AS side
FROM m GROUP BY dt
