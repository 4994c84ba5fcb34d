SELECT max(click_ts) AS max_click_ts FROM click_log
