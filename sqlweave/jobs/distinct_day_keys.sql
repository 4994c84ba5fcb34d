SELECT DISTINCT dt, join_key_ FROM click_log
