WITH landed AS (SELECT *, {{post_hour}} FROM landing_posts),
new_tweets AS (
    SELECT DISTINCT id, author_id, text, hashtags, COLUMNS('^public_metrics_'), lang, created_at, reply_settings,
           attachments_media_keys, geo_place_id, edit_history_tweet_ids
    FROM (SELECT *, id AS tweet_id FROM landed)
    ANTI JOIN (SELECT tweet_id, year, month, day, hour FROM stored_tweets) USING (tweet_id, year, month, day, hour)
),
new_users AS (
    SELECT DISTINCT COLUMNS('^user_'), year, month, day, hour
    FROM landed
    ANTI JOIN (SELECT user_id, year, month, day, hour FROM stored_users) USING (user_id, year, month, day, hour)
    WHERE user_id IS NOT NULL
),
new_media AS (
    FROM (SELECT DISTINCT media_media_key AS media_id, media_type, year, month, day, hour FROM landed)
    ANTI JOIN stored_media USING (media_id, year, month, day, hour)
    WHERE media_id IS NOT NULL
),
tweets AS (SELECT hashtags_list, tweet_date FROM stored_tweets UNION ALL SELECT hashtags, created_at FROM new_tweets),
users AS (
    SELECT username, followers_count, user_popularity FROM stored_users
    UNION ALL SELECT user_username, user_public_metrics_followers_count, {{tier}} FROM new_users
),
attachments AS (FROM stored_media UNION ALL FROM new_media),
{{dashboard_panels}}
