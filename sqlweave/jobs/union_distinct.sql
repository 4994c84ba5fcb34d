SELECT join_key_, dt FROM click_log UNION SELECT join_key_, dt FROM flagged_keys
