SELECT DISTINCT tweet_id, tweet_date::TIMESTAMP AS tweet_date, who_can_reply, user_id, username, verified,
       user_popularity, media_id, media_type, place_id, place_type, place_country_code
FROM stored_tweets
LEFT JOIN stored_media ON list_contains(media_ids, media_id)
LEFT JOIN stored_users ON author_id = user_id
LEFT JOIN stored_places ON tweet_location = place_id
