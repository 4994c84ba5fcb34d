SELECT * FROM click_log
