WITH {{page_posts}},
versions AS (
    SELECT DISTINCT id, replace(text, chr(10), ' ') AS text, created_at,
           post ->> ['$.author_id', '$.lang', '$.reply_settings', '$.geo.place_id', '$.edit_history_tweet_ids',
                     '$.public_metrics.retweet_count', '$.public_metrics.reply_count', '$.public_metrics.like_count',
                     '$.public_metrics.quote_count', '$.public_metrics.impression_count'] AS details,
           post ->> '$.attachments.media_keys[*]' AS media_keys
    FROM page_posts
    WHERE id IS NOT NULL AND {{wire_time}} IS NOT NULL
)
SELECT row_number() OVER (ORDER BY count(*) DESC, hashtag)::INT AS rank, hashtag, count(*) AS count
FROM (SELECT unnest({{hashtags_in_text}}) AS hashtag FROM versions)
GROUP BY hashtag
QUALIFY rank <= 10
