WITH {{dimension_rows}},
scheduled AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTES, received_at::TIMESTAMP) + INTERVAL 5 MINUTES AS due_at,
           min(due_at) OVER (PARTITION BY dimension, entity_id, year, month, day, hour) AS loaded_at
    FROM unknown_offers
)
SELECT dimension, entity_id, date_trunc('hour', created_at::TIMESTAMP) AS post_hour, loaded_at,
       count(DISTINCT content) FILTER (due_at = loaded_at) AS row_count,
       count(DISTINCT line_id) FILTER (due_at > loaded_at) AS ignored_lines
FROM scheduled
GROUP BY ALL
