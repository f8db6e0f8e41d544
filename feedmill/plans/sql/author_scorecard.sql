WITH {{post_hashtags}},
favourites AS (
    SELECT author_id, first(hashtag ORDER BY uses DESC, hashtag) AS top_hashtag
    FROM (SELECT author_id, hashtag, count(*) AS uses FROM post_hashtags GROUP BY ALL)
    GROUP BY author_id
)
SELECT author_id, last(user_username ORDER BY line_id) FILTER (user_id IS NOT NULL) AS username,
       last(user_public_metrics_followers_count ORDER BY line_id) FILTER (user_id IS NOT NULL) AS followers_count,
       count(*) AS post_count, count(DISTINCT post_date) AS active_days,
       count(*) FILTER ('replied_to' IN [link['type'] FOR link IN referenced_tweets]) AS reply_posts,
       count(*) FILTER ('retweeted' IN [link['type'] FOR link IN referenced_tweets]) AS retweet_posts,
       count(*) FILTER (len(attachments_media_keys) > 0) AS media_posts,
       sum(engagement)::BIGINT AS engagement_sum, top_hashtag
FROM posts
LEFT JOIN favourites USING (author_id)
WHERE author_id IS NOT NULL
GROUP BY author_id, top_hashtag
