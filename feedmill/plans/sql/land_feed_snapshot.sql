WITH {{valid_lines}}
SELECT line_id, received_at::TIMESTAMP AS received_at,
       doc ->> 'reply_settings' AS reply_settings,
       CASE WHEN json_type(doc, '$.edit_history_tweet_ids') = 'ARRAY'
            THEN coalesce(array_to_string(doc ->> '$.edit_history_tweet_ids[*]', ','), '')
       END AS edit_history_tweet_ids,
       coalesce(array_to_string([link ->> 'id' FOR link IN linked_posts], ','), '') AS referenced_tweets,
       created_at,
       doc ->> 'lang' AS lang,
       replace(doc ->> 'text', chr(10), ' ') AS text,
       doc ->> 'conversation_id' AS conversation_id,
       doc ->> 'author_id' AS author_id,
       id,
       (doc ->> 'batch_id')::INT AS batch_id,
       CASE WHEN json_type(doc, '$.hashtags') = 'ARRAY'
            THEN coalesce(array_to_string(doc ->> '$.hashtags[*]', ','), '')
       END AS hashtags,
       coalesce(array_to_string(doc ->> '$.attachments.media_keys[*]', ','), '') AS attachments_media_keys,
       (doc ->> '$.public_metrics.retweet_count')::BIGINT AS public_metrics_retweet_count,
       (doc ->> '$.public_metrics.reply_count')::BIGINT AS public_metrics_reply_count,
       (doc ->> '$.public_metrics.like_count')::BIGINT AS public_metrics_like_count,
       (doc ->> '$.public_metrics.quote_count')::BIGINT AS public_metrics_quote_count,
       (doc ->> '$.public_metrics.impression_count')::BIGINT AS public_metrics_impression_count,
       coalesce(array_to_string([link ->> 'id' FOR link IN mentions], ','), '') AS entities_mentions,
       doc ->> '$.user.profile_image_url' AS user_profile_image_url,
       nullif(doc ->> '$.user.pinned_tweet_id', '[]') AS user_pinned_tweet_id,
       doc ->> '$.user.location' AS user_location,
       (doc ->> '$.user.protected')::BOOLEAN AS user_protected,
       (doc ->> '$.user.verified')::BOOLEAN AS user_verified,
       replace(doc ->> '$.user.description', chr(10), ' ') AS user_description,
       doc ->> '$.user.name' AS user_name,
       doc ->> '$.user.id' AS user_id,
       doc ->> '$.user.username' AS user_username,
       doc ->> '$.user.created_at' AS user_created_at,
       (doc ->> '$.user.public_metrics.followers_count')::BIGINT AS user_public_metrics_followers_count,
       (doc ->> '$.user.public_metrics.following_count')::BIGINT AS user_public_metrics_following_count,
       (doc ->> '$.user.public_metrics.tweet_count')::BIGINT AS user_public_metrics_tweet_count,
       (doc ->> '$.user.public_metrics.listed_count')::BIGINT AS user_public_metrics_listed_count,
       doc ->> '$.media.media_key' AS media_media_key,
       doc ->> '$.media.type' AS media_type,
       doc ->> 'in_reply_to_user_id' AS in_reply_to_user_id,
       doc ->> '$.geo.place_id' AS geo_place_id,
       doc ->> '$.place.name' AS place_name,
       doc ->> '$.place.place_type' AS place_place_type,
       doc ->> '$.place.id' AS place_id,
       doc ->> '$.place.country_code' AS place_country_code,
       doc ->> '$.place.full_name' AS place_full_name,
       doc ->> '$.place.country' AS place_country,
       doc ->> '$.place.geo.type' AS place_geo_type,
       to_json((doc ->> '$.place.geo.bbox')::JSON::DOUBLE[])::VARCHAR AS place_geo_bbox,
       {{post_hour}}
FROM valid_lines
