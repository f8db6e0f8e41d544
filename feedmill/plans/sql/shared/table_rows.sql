-- Every row of landing and the stored tables, with its id and the start of its partition's hour.
table_rows AS (
    SELECT 'landing_posts' AS table_name, id, user_id, date_trunc('hour', created_at)::TIMESTAMP AS hour_start
    FROM landing_posts
    UNION ALL SELECT 'stored_tweets', tweet_id, NULL, make_timestamp(year, month, day, hour, 0, 0) FROM stored_tweets
    UNION ALL SELECT 'stored_users', user_id, user_id, make_timestamp(year, month, day, hour, 0, 0) FROM stored_users
    UNION ALL SELECT 'stored_places', place_id, NULL, make_timestamp(year, month, day, hour, 0, 0) FROM stored_places
    UNION ALL SELECT 'stored_media', media_id, NULL, make_timestamp(year, month, day, hour, 0, 0) FROM stored_media
    UNION ALL SELECT 'stored_engagement', tweet_id, NULL, NULL FROM stored_engagement
    UNION ALL SELECT 'stored_activity', user_id, user_id, NULL FROM stored_activity
),
table_names AS (
    SELECT unnest(['landing_posts', 'stored_tweets', 'stored_users', 'stored_places', 'stored_media',
                   'stored_engagement', 'stored_activity']) AS table_name
)
