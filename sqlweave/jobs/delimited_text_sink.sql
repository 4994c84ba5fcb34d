SELECT concat_ws(chr(9), coalesce(pt, ''), coalesce(dt, ''), coalesce(join_key_, ''),
       coalesce(CAST(clicks AS VARCHAR), ''), coalesce(CAST(orders AS VARCHAR), '')) AS value FROM behaviour_staged
