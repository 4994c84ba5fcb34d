SELECT DISTINCT log_id,
  CASE WHEN click_ts BETWEEN -62135596800000 AND 253402300799999
       THEN strftime(make_timestamp(click_ts * 1000), '%Y-%m-%d') ELSE dt END AS dt,
  event_id, page_param, event_param, click_ts, join_key_, device, ext
FROM click_log
