WITH {{page_posts}}
SELECT page_id, position, id, created_at, replace(text, chr(10), ' ') AS text, author ->> 'id' AS user_id,
       (author ->> '$.public_metrics.followers_count')::BIGINT AS followers_count,
       media ->> 'type' AS media_type, place ->> 'country' AS place_country, {{post_hour}}
FROM (SELECT * REPLACE ({{wire_time}} AS created_at) FROM page_posts)
WHERE id IS NOT NULL AND created_at IS NOT NULL
