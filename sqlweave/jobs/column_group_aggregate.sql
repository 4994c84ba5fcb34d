SELECT dt, device, count(*) AS n, count(DISTINCT join_key_) AS n_keys FROM click_log GROUP BY dt, device
