WITH {{post_hashtags}},
ranked AS (
    SELECT post_date, row_number() OVER (PARTITION BY post_date ORDER BY count(*) DESC, hashtag)::INT AS rank, hashtag,
           count(*) AS post_count, count(DISTINCT author_id) AS author_count
    FROM post_hashtags
    GROUP BY post_date, hashtag
)
SELECT today.*, yesterday.rank AS previous_rank
FROM ranked today
LEFT JOIN ranked yesterday ON yesterday.hashtag = today.hashtag AND yesterday.post_date = today.post_date - 1
WHERE today.rank <= 10
