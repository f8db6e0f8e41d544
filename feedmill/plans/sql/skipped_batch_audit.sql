WITH {{valid_lines}},
marked AS (
    SELECT id, (doc ->> 'batch_id')::INT AS batch_id,
           coalesce((doc ->> 'batch_id')::INT > (SELECT greatest(max(batch_id), 0) FROM landing_posts), false) AS lands
    FROM valid_lines
),
safe AS (SELECT id FROM landing_posts UNION SELECT id FROM marked WHERE lands)
SELECT batch_id, count(*) AS line_count, count(DISTINCT id) AS post_count,
       count(DISTINCT id) FILTER (id NOT IN (FROM safe)) AS lost_posts
FROM marked
WHERE NOT lands
GROUP BY batch_id
