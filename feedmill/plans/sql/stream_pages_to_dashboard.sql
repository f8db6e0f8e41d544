WITH {{page_posts}},
deliveries AS (
    SELECT 1 AS refresh, id, created_at::TIMESTAMP AS created_at, hashtags, text, attachments_media_keys AS media_keys,
           edit_history_tweet_ids AS edits,
           [author_id, lang, reply_settings, geo_place_id] || [public_metrics_retweet_count, public_metrics_reply_count,
            public_metrics_like_count, public_metrics_quote_count, public_metrics_impression_count]::VARCHAR[] AS rest,
           user_id, user_username, user_public_metrics_followers_count, user_description, user_pinned_tweet_id,
           [user_name, user_location, user_profile_image_url, user_created_at, user_protected::VARCHAR,
            user_verified::VARCHAR, user_public_metrics_following_count::VARCHAR,
            user_public_metrics_tweet_count::VARCHAR, user_public_metrics_listed_count::VARCHAR] AS user_rest,
           media_media_key, media_type
    FROM landing_posts
    UNION ALL
    SELECT if(fetched_at < '2024-01-13', 1, 2), id, {{wire_time}}, coalesce({{hashtags_in_text}}, []),
           replace(text, chr(10), ' '), post ->> '$.attachments.media_keys[*]',
           from_json(post -> 'edit_history_tweet_ids', '["VARCHAR"]'),
           post ->> ['$.author_id', '$.lang', '$.reply_settings', '$.geo.place_id', '$.public_metrics.retweet_count',
                     '$.public_metrics.reply_count', '$.public_metrics.like_count', '$.public_metrics.quote_count',
                     '$.public_metrics.impression_count'],
           author ->> 'id', author ->> 'username', (author ->> '$.public_metrics.followers_count')::BIGINT,
           replace(author ->> 'description', chr(10), ' '), nullif(author ->> 'pinned_tweet_id', '[]'),
           author ->> ['$.name', '$.location', '$.profile_image_url', '$.created_at', '$.protected', '$.verified',
                       '$.public_metrics.following_count', '$.public_metrics.tweet_count',
                       '$.public_metrics.listed_count'],
           media ->> 'media_key', media ->> 'type'
    FROM page_posts JOIN search_pages USING (page_id)
),
landed AS (SELECT *, date_trunc('hour', created_at) AS slot FROM deliveries WHERE id IS NOT NULL AND slot IS NOT NULL),
tweets AS (
    SELECT DISTINCT id, created_at AS tweet_date, hashtags AS hashtags_list, text, media_keys, edits, rest FROM landed
    QUALIFY refresh = min(refresh) OVER (PARTITION BY id, slot)
),
users AS (
    SELECT DISTINCT COLUMNS('^user_'), slot, user_username AS username,
           user_public_metrics_followers_count AS followers_count, {{tier}} AS user_popularity
    FROM landed WHERE user_id IS NOT NULL QUALIFY refresh = min(refresh) OVER (PARTITION BY user_id, slot)
),
attachments AS (
    SELECT DISTINCT media_media_key, media_type, slot FROM landed WHERE media_media_key IS NOT NULL
    QUALIFY refresh = min(refresh) OVER (PARTITION BY media_media_key, slot)
),
{{dashboard_panels}}
