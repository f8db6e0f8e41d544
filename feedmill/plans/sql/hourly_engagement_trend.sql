WITH {{posts}},
hourly AS (SELECT date_trunc('hour', created_at::TIMESTAMP) AS hour_start, id, engagement FROM posts),
hours AS (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM hourly)
SELECT hour_start, count(id) AS post_count, coalesce(sum(engagement), 0)::BIGINT AS engagement_sum,
       (sum(post_count) OVER last_day)::BIGINT AS post_count_24h,
       (sum(engagement_sum) OVER last_day)::BIGINT AS engagement_sum_24h,
       engagement_sum_24h / nullif(post_count_24h, 0) AS engagement_per_post_24h,
       post_count - lag(post_count, 24) OVER (ORDER BY hour_start) AS post_change
FROM hours
LEFT JOIN hourly USING (hour_start)
GROUP BY hour_start
WINDOW last_day AS (ORDER BY hour_start ROWS 23 PRECEDING)
