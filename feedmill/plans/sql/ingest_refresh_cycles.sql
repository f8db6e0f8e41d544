WITH {{valid_lines}}
SELECT DISTINCT id AS tweet_id, if(received_at < TIMESTAMP '2024-01-11', 1, 2) AS cycle,
       (doc ->> '$.public_metrics.like_count')::BIGINT AS like_count,
       (doc ->> '$.public_metrics.retweet_count')::BIGINT AS retweet_count,
       (doc ->> '$.public_metrics.reply_count')::BIGINT AS reply_count,
       (doc ->> '$.public_metrics.quote_count')::BIGINT AS quote_count,
       (doc ->> '$.public_metrics.impression_count')::BIGINT AS impression_count,
       coalesce(json_array_length(doc, '$.hashtags'), 0)::BIGINT AS hashtags_count,
       coalesce(json_array_length(doc, '$.attachments.media_keys'), 0)::BIGINT AS media_count
FROM valid_lines
QUALIFY cycle = min(cycle) OVER (PARTITION BY id)
