SELECT line_id, id, author_id, created_at::TIMESTAMP AS created_at, text, {{post_hour}}
FROM landing_posts
WHERE created_at >= TIMESTAMP '2023-12-31 18:30:00' AND created_at < TIMESTAMP '2024-01-04 06:15:00'
