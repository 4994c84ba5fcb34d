SELECT c.log_id, c.join_key_, f.reason, f.listed_ms
FROM (SELECT * FROM click_log WHERE dt = '2024-03-07') c
LEFT JOIN (SELECT * FROM flagged_keys WHERE dt = '2024-03-07') f ON f.join_key_ = c.join_key_
