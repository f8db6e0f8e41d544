WITH {{posts}},
conversations AS (
    SELECT conversation_id, count(*) AS post_count, count(*) FILTER (is_reply) AS reply_count,
           count(DISTINCT author_id) AS author_count, min(created_at)::TIMESTAMP AS first_post_at,
           max(created_at)::TIMESTAMP AS last_post_at, min(created_at) FILTER (is_reply) AS first_reply_at
    FROM (SELECT *, 'replied_to' IN [link['type'] FOR link IN referenced_tweets] AS is_reply FROM posts)
    WHERE conversation_id IS NOT NULL
    GROUP BY conversation_id
)
SELECT c.* EXCLUDE (first_reply_at), root.id IS NOT NULL AS has_root, root.author_id AS root_author_id,
       floor((epoch_us(first_reply_at) - epoch_us(root.created_at)) / 1e6)::BIGINT AS first_reply_seconds
FROM conversations c
LEFT JOIN posts root ON root.id = c.conversation_id AND root.conversation_id = c.conversation_id
WHERE c.reply_count > 0
