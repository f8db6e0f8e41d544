WITH {{posts}}
SELECT coalesce(edit_history_tweet_ids[1], id) AS original_id, id AS tweet_id,
       greatest(len(edit_history_tweet_ids), 1)::INT AS version, created_at::TIMESTAMP AS created_at, text,
       count(*) OVER (PARTITION BY original_id) AS collected_versions,
       bool_or(id = original_id) OVER (PARTITION BY original_id) AS has_original
FROM posts
QUALIFY row_number() OVER (PARTITION BY original_id ORDER BY version DESC, created_at DESC, id DESC) = 1
