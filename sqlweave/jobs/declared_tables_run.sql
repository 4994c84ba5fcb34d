SELECT dt, count(*) AS n_rows, count(DISTINCT join_key_) AS n_keys FROM (
  SELECT dt, join_key_ FROM click_log
  UNION ALL SELECT dt, join_key_ FROM flagged_keys) GROUP BY dt
