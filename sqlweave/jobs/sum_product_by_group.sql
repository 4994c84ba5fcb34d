SELECT campaign_id, CAST(coalesce(sum(CAST(price AS BIGINT) * CAST(qty AS BIGINT)), 0) AS BIGINT) AS total FROM spend_lines GROUP BY campaign_id
