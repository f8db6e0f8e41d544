WITH RECURSIVE {{posts}},
shares AS (
    SELECT post.id, post.author_id, post.created_at, source.id AS source_id
    FROM (
        SELECT *, [link['id'] FOR link IN referenced_tweets IF link['type'] IN ('retweeted', 'quoted')][1] AS named
        FROM posts
    ) post
    JOIN posts source ON source.id = post.named AND source.created_at < post.created_at
),
descendants AS (
    SELECT source_id AS tweet_id, author_id, created_at, 1 AS steps FROM shares
    UNION ALL
    SELECT source_id, d.author_id, d.created_at, steps + 1 FROM descendants d JOIN shares ON shares.id = d.tweet_id
)
SELECT tweet_id, count(*) FILTER (steps = 1) AS direct_shares, count(*) AS total_shares, max(steps) AS max_depth,
       count(DISTINCT author_id) AS sharer_count, max(created_at)::TIMESTAMP AS last_share_at
FROM descendants
GROUP BY tweet_id
