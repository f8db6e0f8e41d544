SELECT 'landing' AS source, id, line_id, batch_id, author_id, created_at::TIMESTAMP AS created_at, lang,
       public_metrics_like_count, geo_place_id, user_username, media_type,
       coalesce(len(attachments_media_keys), 0)::INT AS media_count
FROM landing_posts
UNION ALL
SELECT 'archive', id, NULL, NULL, author_id, {{wire_time}}, lang,
       public_metrics.like_count, geo.place_id, NULL, NULL, coalesce(len(attachments.media_keys), 0)::INT
FROM post_archive
