SELECT campaign_id, dt, CAST(coalesce(sum(CAST(price AS BIGINT) * CAST(qty AS BIGINT)), 0) AS BIGINT) AS total, count(*) AS n_lines FROM spend_lines GROUP BY campaign_id, dt
