SELECT c.dt, c.device, count(*) AS clicks, count(f.join_key_) AS flagged_clicks
FROM click_log c LEFT JOIN (SELECT DISTINCT dt, join_key_ FROM flagged_keys) f
  ON c.dt = f.dt AND c.join_key_ = f.join_key_
GROUP BY c.dt, c.device
