WITH {{page_posts}}
SELECT page_id, position, batch_id, id, post ->> 'author_id' AS author_id, created_at, text,
       coalesce(array_to_string({{hashtags_in_text}}, ','), '') AS hashtags,
       author ->> 'username' AS username, (author ->> '$.public_metrics.followers_count')::BIGINT AS followers_count,
       media ->> 'media_key' AS media_key, media ->> 'type' AS media_type,
       place ->> 'id' AS place_id, place ->> 'full_name' AS place_full_name
FROM page_posts
