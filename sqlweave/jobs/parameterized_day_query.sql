SELECT event_id, count(*) AS n FROM click_log WHERE dt = '2024-03-07' GROUP BY event_id
