SELECT v.*, CAST(k.known IS NOT NULL AS INT) AS fillIfJoined
FROM visits v LEFT JOIN (SELECT DISTINCT visitor_id, true AS known FROM known_visitors) k
  ON v.visitor_id IS NOT DISTINCT FROM k.visitor_id
