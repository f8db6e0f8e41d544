WITH {{posts}},
interactions AS (
    SELECT id, created_at, author_id AS source_id, unnest(entities_mentions)['id'] AS target_id, 'mention' AS kind
    FROM posts
    UNION ALL SELECT id, created_at, author_id, in_reply_to_user_id, 'reply' FROM posts
    UNION ALL
    SELECT share.id, share.created_at, share.author_id, original.author_id,
           if(link['type'] = 'quoted', 'quote', 'retweet')
    FROM (SELECT *, unnest(referenced_tweets) AS link FROM posts) AS share
    JOIN posts original ON original.id = link['id']
    WHERE link['type'] IN ('retweeted', 'quoted')
),
edges AS (
    SELECT source_id, target_id, kind, count(DISTINCT id) AS post_count,
           min(created_at)::TIMESTAMP AS first_at, max(created_at)::TIMESTAMP AS last_at
    FROM interactions
    WHERE source_id != target_id
    GROUP BY ALL
)
SELECT *, EXISTS (FROM edges back WHERE back.source_id = edges.target_id AND back.target_id = edges.source_id)
    AS is_mutual
FROM edges
