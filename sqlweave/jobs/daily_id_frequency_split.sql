SELECT join_key_, count(*) AS n,
       CASE WHEN count(*) = 1 THEN 'single' ELSE 'multiple' END AS bucket
FROM click_log WHERE dt = '2024-03-07' GROUP BY join_key_
