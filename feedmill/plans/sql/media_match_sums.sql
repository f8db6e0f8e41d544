SELECT tweet_id, user_id, media_id, len(coalesce(hashtags_list, [])) AS num_hashtags, count(media_id) AS num_media
FROM stored_tweets
LEFT JOIN stored_media ON list_contains(media_ids, media_id)
LEFT JOIN stored_users ON author_id = user_id
GROUP BY tweet_id, coalesce(hashtags_list, []), user_id, media_id
