WITH {{valid_lines}}
SELECT line_id, received_at::TIMESTAMP AS received_at,
       if(received_at >= '2024-01-10 18:30' AND received_at < '2024-01-11 06:15', 1, 2) AS run,
       if(id IS NULL, 'quarantined', 'landed') AS outcome, id, created_at,
       replace(doc ->> 'text', chr(10), ' ') AS text, (doc ->> '$.public_metrics.like_count')::BIGINT AS like_count
FROM feed_lines LEFT JOIN valid_lines USING (line_id, received_at)
