SELECT log_id, dt, join_key_ AS device_key, click_ts FROM click_log
WHERE dt BETWEEN '2024-03-03' AND '2024-03-05' AND device IN ('ios', 'android')
  AND join_key_ IS NOT NULL AND event_id <> 'Home_BannerView'
