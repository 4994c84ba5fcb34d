SELECT log_id, dt, join_key_ FROM click_log c
WHERE EXISTS (SELECT 1 FROM flagged_keys f WHERE f.dt = c.dt AND f.join_key_ = c.join_key_)
