WITH {{post_hashtags}},
daily AS (SELECT post_date, hashtag, count(DISTINCT author_id) AS author_count FROM post_hashtags GROUP BY ALL),
scored AS (
    SELECT today.post_date, today.hashtag, today.author_count,
           coalesce(sum(earlier.author_count), 0)::BIGINT AS prior_count,
           3 * (today.author_count + 1) / (prior_count + 3) AS score
    FROM daily today
    LEFT JOIN daily earlier ON earlier.hashtag = today.hashtag AND today.post_date - earlier.post_date BETWEEN 1 AND 3
    GROUP BY today.post_date, today.hashtag, today.author_count
)
SELECT post_date,
       row_number() OVER (PARTITION BY post_date ORDER BY score DESC, author_count DESC, hashtag)::INT AS rank,
       hashtag, author_count, prior_count, score
FROM scored
WHERE author_count >= 3 AND score > 1
QUALIFY rank <= 10
