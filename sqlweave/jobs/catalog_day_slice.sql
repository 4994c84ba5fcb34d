SELECT log_id, join_key_, event_id, click_ts FROM click_log WHERE dt = '2024-03-07'
