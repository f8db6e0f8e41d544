WITH {{table_rows}},
users AS (
    SELECT user_id FROM stored_users WHERE protected UNION SELECT user_id FROM landing_posts WHERE user_protected
),
posts AS (
    SELECT tweet_id FROM stored_tweets WHERE author_id IN (FROM users)
    UNION SELECT id FROM landing_posts WHERE author_id IN (FROM users)
),
attachments AS (
    SELECT unnest(media_ids) FROM stored_tweets WHERE tweet_id IN (FROM posts)
    EXCEPT SELECT unnest(media_ids) FROM stored_tweets WHERE tweet_id NOT IN (FROM posts)
),
judged AS (
    SELECT *, (user_id IN (FROM users)
               OR table_name IN ('landing_posts', 'stored_tweets', 'stored_engagement') AND id IN (FROM posts)
               OR table_name = 'stored_media' AND id IN (FROM attachments)) IS TRUE AS is_erased
    FROM table_rows
)
SELECT table_name, count(is_erased) AS rows_before, count(*) FILTER (is_erased) AS rows_removed,
       count(*) FILTER (NOT is_erased) AS rows_after, count(DISTINCT id) FILTER (is_erased) AS ids_removed
FROM table_names LEFT JOIN judged USING (table_name)
WHERE table_name != 'stored_places'
GROUP BY table_name
