WITH {{page_posts}}
SELECT id, batch_id, created_at, replace(text, chr(10), ' ') AS text,
       coalesce(array_to_string({{hashtags_in_text}}, ','), '') AS hashtags, author ->> 'username' AS username,
       media ->> 'type' AS media_type, place ->> 'country' AS place_country, {{post_hour}}
FROM (SELECT * REPLACE ({{wire_time}} AS created_at) FROM page_posts)
WHERE id IS NOT NULL AND created_at IS NOT NULL
