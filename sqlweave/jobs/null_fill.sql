SELECT log_id, coalesce(dt, '') AS dt, coalesce(event_id, '') AS event_id,
       coalesce(page_param, '') AS page_param, coalesce(event_param, '') AS event_param, click_ts,
       coalesce(join_key_, '') AS join_key_, coalesce(device, '') AS device, coalesce(ext, '') AS ext
FROM click_log
