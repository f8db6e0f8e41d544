-- A row is loaded on the first date on which its id arrives for its hour; stored rows were there before any date.
WITH landed AS (SELECT *, received_at::DATE AS since, {{post_hour}} FROM landing_posts),
tweets AS (
    FROM (
        SELECT tweet_id, author_id, media_ids, tweet_location, tweet_date, who_can_reply,
               year, month, day, hour, DATE '0001-01-01' AS since FROM stored_tweets
        UNION ALL SELECT id, author_id, attachments_media_keys, geo_place_id, created_at, reply_settings,
                         year, month, day, hour, since FROM landed
    )
    QUALIFY since = min(since) OVER (PARTITION BY tweet_id, year, month, day, hour)
),
snapshots AS (
    FROM (
        SELECT 'user' AS kind, user_id AS id, year, month, day, hour, DATE '0001-01-01' AS since,
               [if(verified, 'verified', NULL), if(protected, 'protected', NULL), 'tier ' || user_popularity] AS traits
        FROM stored_users
        UNION ALL SELECT 'user', user_id, year, month, day, hour, since,
                         [if(user_verified, 'verified', NULL), if(user_protected, 'protected', NULL),
                          'tier ' || {{tier}}]
        FROM landed
        UNION ALL SELECT 'media', media_id, year, month, day, hour, DATE '0001-01-01', [media_type] FROM stored_media
        UNION ALL SELECT 'media', media_media_key, year, month, day, hour, since, [media_type] FROM landed
        UNION ALL SELECT 'place', place_id, year, month, day, hour, DATE '0001-01-01', [place_type] FROM stored_places
        UNION ALL SELECT 'place', place_id, year, month, day, hour, since, [place_place_type] FROM landed
    )
    QUALIFY since = min(since) OVER (PARTITION BY kind, id, year, month, day, hour)
),
named AS (
    SELECT 'user' AS kind, author_id AS id, since FROM tweets
    UNION SELECT 'media', unnest(media_ids), since FROM tweets
    UNION SELECT 'place', tweet_location, since FROM tweets
),
claims AS (
    SELECT kind || ' ' || unnest(traits) AS trait, id, greatest(snapshots.since, named.since) AS since
    FROM snapshots JOIN named USING (kind, id)
    UNION SELECT if(dayname(tweet_date) IN ('Friday', 'Saturday'), 'weekend', 'week'), tweet_id, since FROM tweets
    UNION SELECT 'limited', tweet_id, since FROM tweets WHERE who_can_reply != 'everyone'
)
SELECT refresh_date,
       count(DISTINCT id) FILTER (trait = 'weekend') AS count_weekend_tweets,
       count(DISTINCT id) FILTER (trait = 'week') AS count_week_tweets,
       count(DISTINCT id) FILTER (trait = 'user verified') AS verified_user_count,
       count(DISTINCT id) FILTER (trait = 'user protected') AS protected_user_count,
       count(DISTINCT id) FILTER (trait = 'user tier High') AS high_popularity_user_count,
       count(DISTINCT id) FILTER (trait = 'user tier Middle') AS middle_popularity_user_count,
       count(DISTINCT id) FILTER (trait = 'user tier Low') AS low_popularity_user_count,
       count(DISTINCT id) FILTER (trait = 'media photo') AS photo_media_count,
       count(DISTINCT id) FILTER (trait = 'media video') AS video_media_count,
       count(DISTINCT id) FILTER (trait = 'place city') AS city_count,
       count(DISTINCT id) FILTER (trait = 'limited') AS limited_reply_tweet_count
FROM (SELECT DISTINCT since AS refresh_date FROM landed) LEFT JOIN claims ON since <= refresh_date
GROUP BY refresh_date
