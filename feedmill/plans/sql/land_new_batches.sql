WITH {{valid_lines}},
mark AS (SELECT greatest(max(batch_id), 0) AS old_mark FROM landing_posts)
SELECT (doc ->> 'batch_id')::INT AS batch_id, old_mark, count(*) AS row_count, count(DISTINCT id) AS post_count,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM valid_lines, mark
WHERE (doc ->> 'batch_id')::INT > old_mark
GROUP BY ALL
