WITH {{post_hashtags}},
uses AS (SELECT id, hashtag, count(*) OVER (PARTITION BY hashtag) AS posts FROM post_hashtags)
SELECT a.hashtag AS hashtag_a, b.hashtag AS hashtag_b, count(*) AS pair_count, a.posts AS count_a, b.posts AS count_b,
       count(*) / (a.posts + b.posts - count(*)) AS jaccard,
       count(*) * (SELECT count(DISTINCT id) FROM uses) / (a.posts * b.posts) AS lift
FROM uses a
JOIN uses b ON a.id = b.id AND a.hashtag < b.hashtag
GROUP BY a.hashtag, b.hashtag, a.posts, b.posts
HAVING count(*) >= 3
