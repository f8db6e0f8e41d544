{{posts}},
post_hashtags AS (SELECT *, unnest(list_distinct(hashtags)) AS hashtag FROM posts)
