keywords AS (SELECT unnest(['Education', 'Fun', 'Learn', 'Sport', 'Technology']) AS keyword),
keyword_matches AS (
    SELECT *
    FROM post_archive
    JOIN keywords ON list_contains(
        regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\p{L}\p{N}_]+'),
        lower(keyword))
)
