SELECT tweet_id, user_id, len(coalesce(hashtags_list, [])) AS num_hashtags, count(DISTINCT media_id) AS num_media
FROM stored_tweets
LEFT JOIN (SELECT DISTINCT user_id FROM stored_users) ON author_id = user_id
LEFT JOIN (SELECT DISTINCT media_id FROM stored_media) ON list_contains(media_ids, media_id)
GROUP BY tweet_id, user_id, coalesce(hashtags_list, [])
