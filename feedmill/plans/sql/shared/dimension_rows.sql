-- Every landing row as each dimension sees it: an id, an hour and the rest of its columns as one text.
offered AS (
    SELECT line_id, received_at, created_at, {{post_hour}}, unnest([
        {dimension: 'tweet', entity_id: id, content: json_array(
            author_id, text, hashtags, public_metrics_retweet_count, public_metrics_reply_count,
            public_metrics_like_count, public_metrics_quote_count, public_metrics_impression_count, lang,
            epoch_us(created_at), reply_settings, attachments_media_keys, geo_place_id, edit_history_tweet_ids)},
        {dimension: 'user', entity_id: user_id, content: json_array(
            user_username, user_name, user_description, user_location, user_profile_image_url, user_pinned_tweet_id,
            user_created_at, user_protected, user_verified, user_public_metrics_followers_count,
            user_public_metrics_following_count, user_public_metrics_tweet_count, user_public_metrics_listed_count)},
        {dimension: 'place', entity_id: place_id, content: json_array(
            place_name, place_full_name, place_country, place_country_code, place_place_type)},
        {dimension: 'media', entity_id: media_media_key, content: json_array(media_type)}
    ], recursive := true)
    FROM landing_posts
),
stored AS (
    SELECT 'tweet' AS dimension, tweet_id AS entity_id, year, month, day, hour FROM stored_tweets
    UNION ALL SELECT 'user', user_id, year, month, day, hour FROM stored_users
    UNION ALL SELECT 'place', place_id, year, month, day, hour FROM stored_places
    UNION ALL SELECT 'media', media_id, year, month, day, hour FROM stored_media
),
unknown_offers AS (
    FROM offered ANTI JOIN stored USING (dimension, entity_id, year, month, day, hour) WHERE entity_id IS NOT NULL
)
