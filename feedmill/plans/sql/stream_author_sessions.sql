WITH gaps AS (
    SELECT *, posted - lag(posted) OVER (PARTITION BY author_id ORDER BY posted) > INTERVAL 30 MINUTES AS after_gap
    FROM (SELECT DISTINCT author_id, id, created_at::TIMESTAMP AS posted FROM landing_posts WHERE author_id IS NOT NULL)
)
SELECT author_id, min(posted) AS session_start, max(posted) AS session_end, count(*) AS post_count
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY author_id ORDER BY posted) AS session FROM gaps)
GROUP BY author_id, session
