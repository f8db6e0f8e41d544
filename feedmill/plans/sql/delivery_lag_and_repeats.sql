WITH deliveries AS (
    SELECT line_id, id, received_at, created_at, count(*) AS copies,
           floor((epoch_us(received_at) - epoch_us(created_at)) / 1e6)::BIGINT AS lag,
           line_id = min(line_id) OVER (PARTITION BY id) AS is_first
    FROM landing_posts
    GROUP BY line_id, id, received_at, created_at
)
SELECT date_trunc('hour', received_at::TIMESTAMP) AS received_hour, sum(copies)::BIGINT AS row_count,
       count(*) AS delivery_count, count(*) FILTER (is_first) AS first_deliveries,
       count(*) FILTER (NOT is_first) AS redeliveries, count(*) FILTER (lag > 86400) AS late_count,
       list(lag ORDER BY lag)[(count(*) + 1) // 2] AS median_lag_seconds, max(lag) AS max_lag_seconds,
       count(DISTINCT date_trunc('hour', created_at)) AS partitions_touched
FROM deliveries
GROUP BY received_hour
