SELECT id, (generate_subscripts(tags, 1) - 1)::INT AS position, unnest(tags) AS hashtag
FROM (SELECT id, {{hashtags_in_text}} AS tags FROM post_archive)
