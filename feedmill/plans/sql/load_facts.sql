WITH new_engagement AS (
    SELECT DISTINCT tweet_id, like_count, retweet_count, reply_count, quote_count, impression_count,
           coalesce(len(hashtags_list), 0), coalesce(len(media_ids), 0)
    FROM stored_tweets
    ANTI JOIN stored_engagement USING (tweet_id)
),
new_activity AS (
    SELECT DISTINCT user_id, tweet_count, followers_count, following_count
    FROM stored_users
    ANTI JOIN stored_activity USING (user_id)
    WHERE user_id IS NOT NULL
),
user_tweets AS (
    SELECT DISTINCT tweet_id, coalesce(hashtags_list, []),
           CASE WHEN author_id IN (SELECT user_id FROM stored_users) THEN author_id END
    FROM stored_tweets
)
SELECT *, rows_before + rows_written AS rows_after
FROM (VALUES
    ('tweet_engagement', (SELECT count(*) FROM stored_engagement), (SELECT count(*) FROM new_engagement)),
    ('user_activity', (SELECT count(*) FROM stored_activity), (SELECT count(*) FROM new_activity)),
    ('user_tweets', 0, (SELECT count(*) FROM user_tweets)),
    ('totals', 0, 1)
) AS facts(fact, rows_before, rows_written)
