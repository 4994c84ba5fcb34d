SELECT log_id, lower(trim(join_key_, ' ')) AS key_norm FROM click_log
