WITH RECURSIVE {{posts}},
replies AS (
    SELECT post.id, parent.id AS parent_id
    FROM (
        SELECT *, [link['id'] FOR link IN referenced_tweets IF link['type'] = 'replied_to'][1] AS named FROM posts
    ) post
    LEFT JOIN posts parent ON parent.id = post.named AND parent.created_at < post.created_at
),
threads AS (
    SELECT id AS tweet_id, parent_id, id AS root_id, 0 AS depth FROM replies WHERE parent_id IS NULL
    UNION ALL
    SELECT id, replies.parent_id, root_id, depth + 1 FROM replies JOIN threads ON replies.parent_id = tweet_id
)
SELECT * FROM threads
