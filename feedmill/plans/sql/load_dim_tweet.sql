WITH offered AS (
    SELECT DISTINCT id AS tweet_id, author_id, text AS tweet_text, hashtags AS hashtags_list,
           public_metrics_retweet_count AS retweet_count, public_metrics_reply_count AS reply_count,
           public_metrics_like_count AS like_count, public_metrics_quote_count AS quote_count,
           public_metrics_impression_count AS impression_count, lang AS language, created_at::TIMESTAMP AS tweet_date,
           reply_settings AS who_can_reply, attachments_media_keys AS media_ids, geo_place_id AS tweet_location,
           edit_history_tweet_ids AS edit_history_ids, {{post_hour}}
    FROM landing_posts
)
SELECT * REPLACE (
    if(hashtags_list IS NULL, NULL, coalesce(array_to_string(hashtags_list, ','), '')) AS hashtags_list,
    if(media_ids IS NULL, NULL, coalesce(array_to_string(media_ids, ','), '')) AS media_ids,
    if(edit_history_ids IS NULL, NULL, coalesce(array_to_string(edit_history_ids, ','), '')) AS edit_history_ids)
FROM offered
ANTI JOIN stored_tweets USING (tweet_id, year, month, day, hour)
