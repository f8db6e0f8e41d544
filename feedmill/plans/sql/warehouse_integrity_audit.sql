WITH sources AS (
    SELECT 'tweet_user' AS link, author_id AS id FROM stored_tweets
    UNION SELECT 'tweet_media', unnest(media_ids) FROM stored_tweets
    UNION SELECT 'tweet_place', tweet_location FROM stored_tweets
    UNION SELECT 'tweet_engagement', tweet_id FROM stored_tweets
    UNION SELECT 'user_activity', user_id FROM stored_users
),
targets AS (
    SELECT link, id, count(*) AS copies
    FROM (
        SELECT 'tweet_user' AS link, user_id AS id FROM stored_users
        UNION ALL SELECT 'tweet_media', media_id FROM stored_media
        UNION ALL SELECT 'tweet_place', place_id FROM stored_places
        UNION ALL SELECT 'tweet_engagement', tweet_id FROM stored_engagement
        UNION ALL SELECT 'user_activity', user_id FROM stored_activity
    )
    GROUP BY ALL
),
compared AS (FROM (SELECT *, true AS in_source FROM sources) FULL JOIN targets USING (link, id))
SELECT link, count(id) FILTER (in_source AND copies > 0) AS matched_ids,
       count(id) FILTER (copies IS NULL) AS missing_ids, count(id) FILTER (in_source IS NULL) AS unreferenced_ids,
       count(id) FILTER (copies > 1) AS repeated_ids, coalesce(max(copies) FILTER (id IS NULL), 0) AS null_id_rows
FROM (VALUES ('tweet_user'), ('tweet_media'), ('tweet_place'), ('tweet_engagement'), ('user_activity')) AS links(link)
LEFT JOIN compared USING (link)
GROUP BY link
