WITH tweets AS (SELECT *, dayname(tweet_date) IN ('Friday', 'Saturday') AS on_weekend FROM stored_tweets),
authors AS (FROM stored_users WHERE user_id IN (SELECT author_id FROM tweets)),
attachments AS (FROM stored_media WHERE media_id IN (SELECT unnest(media_ids) FROM tweets)),
locations AS (FROM stored_places WHERE place_id IN (SELECT tweet_location FROM tweets))
SELECT NULL::VARCHAR AS tweet_id, NULL::VARCHAR AS user_id, NULL::VARCHAR AS place_id, NULL::VARCHAR AS media_id,
       (SELECT count(DISTINCT tweet_id) FROM tweets WHERE on_weekend) AS count_weekend_tweets,
       (SELECT count(DISTINCT tweet_id) FROM tweets WHERE NOT on_weekend) AS count_week_tweets,
       (SELECT count(DISTINCT user_id) FROM authors WHERE verified) AS verified_user_count,
       (SELECT count(DISTINCT user_id) FROM authors WHERE protected) AS protected_user_count,
       (SELECT count(DISTINCT user_id) FROM authors WHERE user_popularity = 'High') AS high_popularity_user_count,
       (SELECT count(DISTINCT user_id) FROM authors WHERE user_popularity = 'Middle') AS middle_popularity_user_count,
       (SELECT count(DISTINCT user_id) FROM authors WHERE user_popularity = 'Low') AS low_popularity_user_count,
       (SELECT count(DISTINCT media_id) FROM attachments WHERE media_type = 'photo') AS photo_media_count,
       (SELECT count(DISTINCT media_id) FROM attachments WHERE media_type = 'video') AS video_media_count,
       (SELECT count(DISTINCT place_id) FROM locations WHERE place_type = 'city') AS city_count,
       (SELECT count(DISTINCT tweet_id) FROM tweets WHERE who_can_reply != 'everyone') AS limited_reply_tweet_count
