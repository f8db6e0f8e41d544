WITH tweets AS (SELECT * EXCLUDE (year, month, day, hour), tweet_date::DATE AS post_date FROM stored_tweets),
users AS (SELECT DISTINCT user_id, verified, user_popularity, make_date(year, month, day) AS seen FROM stored_users),
media AS (SELECT DISTINCT media_id, media_type, make_date(year, month, day) AS seen FROM stored_media),
places AS (SELECT DISTINCT place_id, place_type, make_date(year, month, day) AS seen FROM stored_places)
SELECT post_date, count(DISTINCT tweet_id) AS tweet_count,
       count(DISTINCT tweet_id) FILTER (who_can_reply != 'everyone') AS limited_reply_tweet_count,
       count(DISTINCT user_id) FILTER (verified) AS verified_user_count,
       count(DISTINCT user_id) FILTER (user_popularity = 'High') AS high_popularity_user_count,
       count(DISTINCT user_id) FILTER (user_popularity = 'Middle') AS middle_popularity_user_count,
       count(DISTINCT user_id) FILTER (user_popularity = 'Low') AS low_popularity_user_count,
       count(DISTINCT media_id) FILTER (media_type = 'photo') AS photo_media_count,
       count(DISTINCT media_id) FILTER (media_type = 'video') AS video_media_count,
       count(DISTINCT place_id) FILTER (place_type = 'city') AS city_count
FROM tweets
LEFT JOIN users ON users.seen = post_date AND user_id = author_id
LEFT JOIN media ON media.seen = post_date AND list_contains(media_ids, media_id)
LEFT JOIN places ON places.seen = post_date AND place_id = tweet_location
GROUP BY post_date
