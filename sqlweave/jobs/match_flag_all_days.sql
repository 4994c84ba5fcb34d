SELECT log_id, dt, join_key_,
       CAST(CASE WHEN EXISTS (SELECT 1 FROM flagged_keys f WHERE f.join_key_ IS NOT DISTINCT FROM c.join_key_)
            THEN 1 ELSE 0 END AS INTEGER) AS is_joined
FROM click_log c
