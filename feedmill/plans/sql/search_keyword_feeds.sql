WITH {{keyword_matches}}
SELECT keyword, id, author_id, post_time AS created_at, text
FROM (SELECT *, {{wire_time}} AS post_time FROM keyword_matches)
WHERE lang = 'en' AND len({{hashtags_in_text}}) > 0
  AND post_time >= TIMESTAMP '2024-01-04' AND post_time < TIMESTAMP '2024-01-10'
