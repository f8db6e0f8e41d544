SELECT date_trunc('hour', created_at::TIMESTAMP) AS window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS row_count, count(DISTINCT id) AS post_count, count(DISTINCT author_id) AS author_count,
       count(DISTINCT id) FILTER (len(attachments_media_keys) > 0) AS media_post_count
FROM landing_posts
GROUP BY window_start
