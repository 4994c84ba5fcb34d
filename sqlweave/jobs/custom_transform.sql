SELECT join_key_, min(dt) AS first_dt, count(*) AS n_rows FROM (
  SELECT dt, join_key_ FROM click_log
  UNION ALL SELECT dt, join_key_ FROM flagged_keys)
WHERE join_key_ IS NOT NULL GROUP BY join_key_
