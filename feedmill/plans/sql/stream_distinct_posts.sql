SELECT id, created_at::TIMESTAMP AS created_at, line_id, author_id, public_metrics_like_count AS like_count
FROM landing_posts
QUALIFY row_number() OVER (PARTITION BY id, created_at ORDER BY line_id) = 1
