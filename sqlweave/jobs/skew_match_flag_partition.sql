SELECT c.*, CAST(CASE WHEN EXISTS (SELECT 1 FROM flagged_keys f WHERE f.dt = c.dt AND f.join_key_ IS NOT DISTINCT FROM c.join_key_) THEN 1 ELSE 0 END AS INTEGER) AS "fillIfJoined"
FROM click_log c WHERE c.dt = '2024-03-07'
