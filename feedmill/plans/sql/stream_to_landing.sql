WITH {{valid_lines}}
SELECT line_id, id, (doc ->> 'batch_id')::INT AS batch_id, doc ->> 'author_id' AS author_id, created_at,
       replace(doc ->> 'text', chr(10), ' ') AS text, doc ->> '$.user.username' AS username,
       (doc ->> '$.public_metrics.like_count')::BIGINT AS like_count,
       coalesce(json_array_length(doc, '$.attachments.media_keys'), 0)::INT AS media_count,
       len(mentions)::INT AS mention_count, {{post_hour}}
FROM valid_lines
