WITH uses AS (
    SELECT id, unnest(hashtags) AS hashtag, date_trunc('hour', created_at::TIMESTAMP) - to_hours(age) AS window_start
    FROM landing_posts, range(6) AS ages(age)
)
SELECT window_start, window_start + INTERVAL 6 HOURS AS window_end,
       row_number() OVER (PARTITION BY window_start ORDER BY count(DISTINCT id) DESC, hashtag)::INT AS rank,
       hashtag, count(DISTINCT id) AS post_count
FROM uses
WHERE hashtag IS NOT NULL
GROUP BY window_start, hashtag
QUALIFY rank <= 5
