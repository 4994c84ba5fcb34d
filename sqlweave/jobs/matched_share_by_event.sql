SELECT dt, event_id, count(*) AS n, count(*) FILTER (WHERE hit) AS n_matched,
       count(*) FILTER (WHERE hit) / count(*) AS share
FROM (SELECT c.dt, c.event_id, EXISTS (SELECT 1 FROM flagged_keys f WHERE f.dt = c.dt AND f.join_key_ IS NOT DISTINCT FROM c.join_key_) AS hit FROM click_log c) GROUP BY dt, event_id
