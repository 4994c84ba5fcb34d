SELECT ext, device, event_id, page_param FROM click_log
